"""Table detection from the lines and words on a page.

Ruled tables are detected from edges, their intersections and the cells they enclose, following Nurminen,
*Algorithmic Extraction of Data in Tables in PDF Documents* (2013).

Pages are independent, and the data per page is bounded regardless of document length. Each
input is therefore shuffled once into one row per page, deduplicating marks during aggregation.
Every later step adds an array column to that row: ``edges``, ``clusters``, ``rules``, ``cells``
and ``tables``.
"""
