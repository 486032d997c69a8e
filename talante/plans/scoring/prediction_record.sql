WITH
-- include: scored_incoming
SELECT text, predicted_label, confidence FROM scored
