-- Every citation row reversed.
SELECT cited, citing FROM cite_edges
