-- Every distinct non-null citation pair once.
SELECT DISTINCT citing, cited FROM cite_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
