"""The analytics, as functions from DataFrames to DataFrames.

* ``citations`` -- inversion, citing lists, in-degree, legacy list lengths
* ``records``   -- projection, key/value packing, claims cleaning, unions, diffs
* ``summaries`` -- country/year/class summaries of the patent records
* ``joins``     -- counts joined to records, name lookups, the SQL report
* ``linkage``   -- citations paired with the records of both ends
* ``quality``   -- duplicates, mutual citations, delivery validation
* ``ranking``   -- top-k, heavy hitters, distinct citers, sampling
* ``text``      -- word counts over text lines
* ``sorting``   -- per-key layout, positions in a total order, sort validation
* ``graph``     -- iterative graph algorithms on the citation graph
* ``custom``    -- the caller's own row, group and external-program code
"""
