"""DuckDB SQL reference implementations of the exact deduplication and benchmark contamination queries."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

DUPLICATE_GROUPS = f"""
select doc_id, max(doc_id) over copies as keep_id, count(*) over copies as group_size,
       doc_id is not distinct from max(doc_id) over copies as kept, sha256(lowered) as text_sha256
from (select doc_id, {_LOWERED} as lowered from documents)
window copies as (partition by lowered)
"""

BENCHMARK_OVERLAP = f"""
with docs as materialized (select row_number() over () as doc, doc_id, {_WORDS} as words from documents),
items as (select item_id, {_WORDS} as words, least(len(words), 10) as width from benchmark),
item_windows as (
    select item_id, width, array_to_string(words[start:start + width - 1], ' ') as run
    from items, unnest(range(1, len(words) - width + 2)) as starts(start)
    where width > 0
),
doc_words as (select doc, unnest(words) as word, generate_subscripts(words, 1) as start from docs),
doc_windows as (
    select doc, width, start, array_to_string(ahead[1:width], ' ') as run
    from (select doc, start, list(word) over (partition by doc order by start rows between current row and 9 following)
          from doc_words) runs(doc, start, ahead),
         (select distinct width from item_windows)
),
hits as (
    select doc, count(distinct word) as n_hit, count(distinct item_id) as n_items,
           array_to_string(list_sort(list(distinct item_id::varchar)), ',') as item_ids
    from (select doc, item_id, unnest(range(start, start + width)) as word
          from doc_windows join item_windows using (run, width))
    group by doc
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(item_ids, '')) as items_sha256, hits.doc is not null as contaminated
from docs left join hits on docs.doc = hits.doc
"""
