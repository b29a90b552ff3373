-- Store references that cannot be resolved: an unknown collection, or a
-- (collection, id) without an entity row.  DuckDB over store_documents and
-- store_entities.
WITH refs AS (
  SELECT about AS owner, 'provided_chos' AS list, CAST(i - 1 AS INTEGER) AS pos,
         provided_chos[i].collection AS collection, provided_chos[i].id AS id
  FROM store_documents, range(1, len(coalesce(provided_chos, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'proxies' AS list, CAST(i - 1 AS INTEGER) AS pos,
         proxies[i].collection AS collection, proxies[i].id AS id
  FROM store_documents, range(1, len(coalesce(proxies, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'aggregations' AS list, CAST(i - 1 AS INTEGER) AS pos,
         aggregations[i].collection AS collection, aggregations[i].id AS id
  FROM store_documents, range(1, len(coalesce(aggregations, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'aggregator_aggregation' AS list, CAST(i - 1 AS INTEGER) AS pos,
         aggregator_aggregation[i].collection AS collection, aggregator_aggregation[i].id AS id
  FROM store_documents, range(1, len(coalesce(aggregator_aggregation, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'agents' AS list, CAST(i - 1 AS INTEGER) AS pos,
         agents[i].collection AS collection, agents[i].id AS id
  FROM store_documents, range(1, len(coalesce(agents, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'concepts' AS list, CAST(i - 1 AS INTEGER) AS pos,
         concepts[i].collection AS collection, concepts[i].id AS id
  FROM store_documents, range(1, len(coalesce(concepts, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'places' AS list, CAST(i - 1 AS INTEGER) AS pos,
         places[i].collection AS collection, places[i].id AS id
  FROM store_documents, range(1, len(coalesce(places, [])) + 1) t(i)
  UNION ALL
  SELECT about AS owner, 'timespans' AS list, CAST(i - 1 AS INTEGER) AS pos,
         timespans[i].collection AS collection, timespans[i].id AS id
  FROM store_documents, range(1, len(coalesce(timespans, [])) + 1) t(i)
  UNION ALL
  SELECT id AS owner, 'web_resources' AS list, CAST(i - 1 AS INTEGER) AS pos,
         web_resources[i].collection AS collection, web_resources[i].id AS id
  FROM (SELECT DISTINCT ON (id) * FROM store_entities WHERE collection = 'Aggregation') a,
       range(1, len(coalesce(web_resources, [])) + 1) t(i)
),
known AS (SELECT DISTINCT collection, id FROM store_entities)
SELECT owner, list, pos, r.collection, r.id,
       CASE WHEN r.collection IS NULL OR r.collection NOT IN ('ProvidedCHO', 'Proxy', 'Aggregation',
                 'AggregatorAggregation', 'Agent', 'Concept', 'Place', 'Timespan', 'WebResource')
            THEN 'unknown_collection' ELSE 'missing_id' END AS reason
FROM refs r
WHERE r.collection IS NULL
   OR r.collection NOT IN ('ProvidedCHO', 'Proxy', 'Aggregation', 'AggregatorAggregation', 'Agent',
                           'Concept', 'Place', 'Timespan', 'WebResource')
   OR NOT EXISTS (SELECT 1 FROM known k WHERE k.collection = r.collection AND k.id = r.id)
