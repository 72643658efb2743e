"""Reference SQL (DuckDB) of the ranked search."""

BEST_DOCUMENTS_SQL = r"""
with terms as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), lengths as (
    select doc_id, count(*) as n from terms group by doc_id
), totals as (
    select count(*) as documents, sum(n)::bigint as length from lengths
), counts as (
    select doc_id, term, count(*) as tf from terms group by doc_id, term
), held as (
    select term, count(*) as df from counts group by term
), asked as (
    select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from (select distinct item_id, text from benchmark)
), weighed as (
    select item_id, term, floor(1000 * ln((2 * documents + 2)::double / (2 * df + 1)))::bigint as w
    from asked join held using (term), totals
), scored as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * documents) // length))))::bigint as score
    from weighed join counts using (term) join lengths using (doc_id), totals
    group by item_id, doc_id
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::integer as rank, doc_id, score
from scored where score > 0
qualify rank <= 10
"""
