-- Completeness of library records: per valid line, the id (first 001), the
-- share of the twelve listed fields present and their occurrence counts.
-- DuckDB over marc_lines.
WITH parsed AS (
  SELECT line_id,
         coalesce(from_json(json_extract(line, '$.controlfield'),
                            '[{"tag":"VARCHAR","content":"VARCHAR"}]'), []) AS cf,
         coalesce(from_json(json_extract(line, '$.datafield'),
                            '[{"tag":"VARCHAR","subfield":[{"code":"VARCHAR","content":"VARCHAR"}]}]'), []) AS df
  FROM marc_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
),
counted AS (
  SELECT line_id, list_filter(cf, lambda c: c.tag = '001')[1].content AS record_id,
         [
    CAST(len(list_filter(cf, lambda c: c.tag = '001')) AS BIGINT),
    CAST(len(list_filter(cf, lambda c: c.tag = '005')) AS BIGINT),
    CAST(len(list_filter(cf, lambda c: c.tag = '008')) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '041'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'a')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '100'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'a')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '100'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'd')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '245'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'a')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '245'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'b')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '260'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'a')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '260'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'c')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '500'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'a')))), 0) AS BIGINT),
    CAST(coalesce(list_sum(list_transform(list_filter(df, lambda d: d.tag = '650'),
         lambda d: len(list_filter(coalesce(d.subfield, []), lambda s: s.code = 'a')))), 0) AS BIGINT)
         ] AS counts
  FROM parsed
)
SELECT line_id, record_id,
       len(list_filter(counts, lambda c: c > 0)) / 12.0 AS completeness, counts
FROM counted
