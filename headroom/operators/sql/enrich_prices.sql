-- uses: stored_rows as facts, dedup_dimension as dimension, labelled_rows
SELECT * FROM labelled_rows
