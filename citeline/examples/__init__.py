"""Example caller programs for the external-program hook.

``claims_map.py`` and ``claims_reduce.py`` are stand-alone scripts (any
language would do) that compute the floored average claims per country
when run by :func:`citeline.operators.custom.pipe_commands`.
"""

from pathlib import Path

EXAMPLES_DIR = Path(__file__).parent
CLAIMS_MAP = EXAMPLES_DIR / "claims_map.py"
CLAIMS_REDUCE = EXAMPLES_DIR / "claims_reduce.py"
