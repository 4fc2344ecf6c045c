"""Reduce program: 'country TAB claims' lines grouped by country in, 'country TAB average' out.

A blank claims value counts as 0; a value that is not an optional minus
sign followed by ASCII digits is skipped.  The average is floored.
"""

import re
import sys

WHOLE = re.compile(r"-?[0-9]+")


def flush(key, total, n):
    if key is not None and n:
        sys.stdout.write(f"{key}\t{total // n}\n")


key, total, n = None, 0, 0
for line in sys.stdin:
    country, _, claims = line.rstrip("\n").partition("\t")
    if country != key:
        flush(key, total, n)
        key, total, n = country, 0, 0
    value = claims.strip(" \t\r\n")
    if value == "":
        n += 1
    elif WHOLE.fullmatch(value):
        total += int(value)
        n += 1
flush(key, total, n)
