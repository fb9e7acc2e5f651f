-- Divergence of every source from the other sources of its language, and its 200 most telling terms.
with docs as (
    select row_number() over () as row_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
), occurrences as (
    select row_id, lang, source, unnest(terms) as term from docs
), kept as (
    select lang, term, count(*) as n from occurrences group by all having count(distinct row_id) >= 3
), languages as (
    select lang, sum(n) as n, count(*) as v from kept group by lang
), uses as (
    select o.lang, o.source, o.term, count(*) as n from occurrences o join kept using (lang, term) group by all
), groups as (
    select g.lang, g.source, coalesce(sum(u.n), 0) as n
    from (select distinct lang, source from docs) g left join uses u using (lang, source) group by all
), shares as (
    select g.lang, g.source, k.term, coalesce(u.n, 0) as n,
        1 + (1000000000::hugeint * (coalesce(u.n, 0) + 1)) // (g.n + l.v)::hugeint as p,
        1 + (1000000000::hugeint * (k.n + 1)) // (l.n + l.v)::hugeint as q
    from groups g join kept k using (lang) join languages l using (lang) left join uses u using (lang, source, term)
), pairs as (
    select a.lang, a.source, b.source as item, sum((a.p - b.p) * (a.p - b.p) // b.p) as value
    from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source != b.source group by all
), every_pair as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(p.value, 0) as value
    from groups a join groups b on a.lang = b.lang and a.source != b.source
    left join pairs p on p.lang = a.lang and p.source = a.source and p.item = b.source
), items as (
    from every_pair union all
    select lang, source, 'term', term, (p - q) * (p - q) // q from shares where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
    row_number() over (partition by lang, source, part order by value desc, encode(item))::int as rank
from items
qualify part = 'pair' or rank <= 200
