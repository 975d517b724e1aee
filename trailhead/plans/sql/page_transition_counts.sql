-- Moves from view n to view n + 1 of a visit, per pair of page templates.
WITH v AS (SELECT DISTINCT session_key, clickstream_visit_page_num, page_template FROM session_pageview),
t AS (
  SELECT a.page_template AS from_template, b.page_template AS to_template, count(*) AS transitions
  FROM v a JOIN v b ON a.session_key = b.session_key
                   AND b.clickstream_visit_page_num = a.clickstream_visit_page_num + 1
  GROUP BY 1, 2
)
SELECT from_template, to_template, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_template) AS share
FROM t
