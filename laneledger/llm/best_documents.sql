WITH document_terms AS (
    SELECT place, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+'
    )) AS term
    FROM (SELECT row_number() OVER () AS place, doc_id, text FROM documents)
), item_terms AS (
    SELECT item_id, text, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+'
    )) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), counts AS MATERIALIZED (
    SELECT place, doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY place) AS n_terms
    FROM document_terms
    GROUP BY place, doc_id, term
), corpus AS (
    SELECT count(DISTINCT place) AS n_documents, sum(tf) AS all_terms FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(n_documents) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus
    GROUP BY term
), scores AS (
    SELECT item_id, text, doc_id,
           sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n_terms * n_documents) // all_terms))))
               AS score
    FROM item_terms JOIN counts USING (term) JOIN weights USING (term), corpus
    GROUP BY item_id, text, place, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
