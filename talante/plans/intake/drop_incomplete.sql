SELECT example_id, text, label FROM labelled_texts WHERE text IS NOT NULL AND label IS NOT NULL
