-- The words of each page that have a text and a finite box, once each.
SELECT DISTINCT doc_id, page, x0, y0, x1, y1, word FROM page_words
WHERE word IS NOT NULL AND isfinite(x0) AND isfinite(y0) AND isfinite(x1) AND isfinite(y1)
