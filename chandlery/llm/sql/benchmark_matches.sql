-- Each benchmark item's ten best documents by BM25 in whole numbers.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), counted AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER () AS total_length,
        (SELECT count(DISTINCT id) FROM counted WHERE NOT is_item) AS n_documents
    FROM counted
    WHERE NOT is_item
), scored AS (
    SELECT item.id AS item_id, doc_id,
        sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT * (1000000000 * held.tf
            // (1000 * held.tf + 8 * (10 + 90 * n * n_documents // total_length))))::BIGINT AS score
    FROM held JOIN counted AS item ON item.is_item AND item.term = held.term
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
