"""Map program: comma-separated patent record lines in, 'country TAB claims' out.

The country is the 5th field with its double quotes removed; claims is the
9th field, passed on as it is.
"""

import csv
import sys

COUNTRY, CLAIMS = 4, 8

for fields in csv.reader(sys.stdin):
    if len(fields) <= CLAIMS:
        continue
    sys.stdout.write(fields[COUNTRY].replace('"', "") + "\t" + fields[CLAIMS] + "\n")
