-- The complete corpus rows, and the incoming texts whose hand label occurs among them.
complete AS (FROM labelled_texts WHERE text IS NOT NULL AND label IS NOT NULL),
gradable AS (FROM incoming_texts WHERE label IN (SELECT label FROM complete))
