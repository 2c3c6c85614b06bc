"""DuckDB SQL equivalents of the crawl jobs that do not parse HTML."""

URL_FRONTIER = """
SELECT url_template, page, replace(url_template, '{page}', page::VARCHAR) AS url
FROM (SELECT url_template, unnest(range(1, 21))::INT AS page
      FROM (SELECT DISTINCT url_template FROM fetch_log WHERE url_template IS NOT NULL))
"""

TRIAGE_FETCHES = """
SELECT fetch_id, crawl_id, url_template, page, status,
       CASE WHEN EXISTS (SELECT 1 FROM fetch_log r WHERE r.crawl_id = f.crawl_id AND r.url_template = f.url_template
                                                     AND r.status = 403 AND r.page < f.page) THEN 'unreached'
            WHEN status = 200 THEN 'parsed' WHEN status = 403 THEN 'forbidden' ELSE 'skipped' END AS outcome
FROM fetch_log f WHERE url_template IS NOT NULL AND page IS NOT NULL
"""

CRAWL_RESUME_LIST = """
WITH wanted AS (
    SELECT crawl_id, url_template, unnest(range(1, 21))::INT AS page
    FROM (SELECT DISTINCT crawl_id, url_template FROM fetch_log WHERE url_template IS NOT NULL AND page IS NOT NULL)
)
SELECT crawl_id, url_template, w.page, replace(url_template, '{page}', w.page::VARCHAR) AS url,
       count(*) FILTER (WHERE f.page = w.page) AS attempts
FROM wanted w JOIN fetch_log f USING (crawl_id, url_template)
GROUP BY crawl_id, url_template, w.page
HAVING count(*) FILTER (WHERE (f.page = w.page AND status = 200) OR (f.page <= w.page AND status = 403)) = 0
"""

DETAIL_LINK_BATCH = """
SELECT * FROM (SELECT DISTINCT ingest_seq, links FROM raw_listings ORDER BY ingest_seq LIMIT 20) WHERE links IS NOT NULL
"""

DETAIL_BACKLOG = """
SELECT links, first_seq, count(fetch_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM (SELECT links, min(ingest_seq) AS first_seq FROM raw_listings WHERE links IS NOT NULL GROUP BY links)
LEFT JOIN (SELECT * FROM fetch_log WHERE url_template IS NULL) ON url = links
GROUP BY links, first_seq HAVING count(*) FILTER (WHERE status = 200) = 0
"""
