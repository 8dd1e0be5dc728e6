"""DuckDB statements stating what the universe and earnings jobs return."""

from __future__ import annotations

from oreglint.operators.universe import LEGAL_SUFFIXES, SEGMENT_KEYWORDS

_FIELDS = """list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,]*)', 1),
                            lambda v: replace(v, '"', ''))"""

PARSED_CTE = f"""
content AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line
  FROM holding_lines WHERE NOT regexp_full_match(line, '\\s*')
),
hdr AS (
  SELECT file_name, line_no AS header_no,
         list_transform({_FIELDS}, lambda h: lower(trim(h))) AS header
  FROM (SELECT *, min(line_no) OVER (PARTITION BY file_name) AS first_no FROM content)
  WHERE line_no = first_no
),
cells AS (
  SELECT c.file_name, c.line_no, h.header, {_FIELDS} AS f
  FROM content c JOIN hdr h ON h.file_name = c.file_name AND c.line_no > h.header_no
),
parsed AS (
  SELECT file_name, regexp_replace(file_name, '\\.csv$', '') AS fund, line_no,
    nullif(f[coalesce(nullif(list_position(header, 'ticker'), 0),
                      nullif(list_position(header, 'symbol'), 0))], '') AS ticker,
    nullif(f[coalesce(nullif(list_position(header, 'holding name'), 0),
                      nullif(list_position(header, 'name'), 0),
                      nullif(list_position(header, 'security name'), 0))], '') AS name
  FROM cells
)"""

UNIQUE_CTE = PARSED_CTE + """,
uniq AS (
  SELECT ticker,
    (SELECT p2.name FROM parsed p2 WHERE p2.ticker = p.ticker AND p2.name IS NOT NULL
     ORDER BY p2.file_name, p2.line_no LIMIT 1) AS name,
    (SELECT p3.fund FROM parsed p3 WHERE p3.ticker = p.ticker
     ORDER BY p3.file_name, p3.line_no LIMIT 1) AS fund
  FROM (SELECT DISTINCT ticker FROM parsed WHERE ticker IS NOT NULL) p
)"""

_SUFFIXES = ", ".join(f"' {s}'" for s in LEGAL_SUFFIXES)


def _clean(expr: str) -> str:
    """Upper, trim, remove the longest listed suffix at the end, trim again."""
    up = f"trim(upper(coalesce({expr}, '')))"
    longest = (f"(SELECT max_by(sfx, length(sfx)) FROM unnest([{_SUFFIXES}]) AS t(sfx) "
               f"WHERE ends_with({up}, sfx))")
    return (f"trim(CASE WHEN {longest} IS NULL THEN {up} "
            f"ELSE left({up}, length({up}) - length({longest})) END)")


CLEAN_CTE = UNIQUE_CTE + f""",
named AS (
  SELECT ticker, name, {_clean('name')} AS clean_name FROM uniq
)"""

DIRECTORY_PART = """,
queries AS (
  SELECT ticker, 1 AS tier, 'original' AS query_tier, left(trim(upper(name)), 50) AS query
  FROM named WHERE name IS NOT NULL AND trim(name) <> ''
  UNION ALL
  SELECT ticker, 2, 'cleaned', left(clean_name, 50)
  FROM named WHERE name IS NOT NULL AND trim(name) <> '' AND left(clean_name, 50) <> ''
    AND left(clean_name, 50) <> left(trim(upper(name)), 50)
),
cand AS (
  SELECT q.ticker, q.tier, q.query_tier, d.result_pos, d.ticker AS us_ticker,
    CASE WHEN contains(upper(d.name), q.query) OR contains(q.query, upper(d.name))
         THEN 0 ELSE 1 END AS m
  FROM queries q JOIN security_directory d ON d.query = q.query
  WHERE d.locale = 'us' AND d.market IN ('stocks', 'otc')
),
best_dir AS (
  SELECT ticker, arg_min(us_ticker, (tier, m, result_pos)) AS us_ticker,
    arg_min(query_tier, (tier, m, result_pos)) AS query_tier,
    arg_min(CASE WHEN m = 0 THEN 'name' ELSE 'fallback' END, (tier, m, result_pos)) AS match_tier
  FROM cand GROUP BY ticker
),
by_dir AS (
  SELECT u.ticker, b.us_ticker, b.query_tier, b.match_tier
  FROM uniq u LEFT JOIN best_dir b USING (ticker)
)"""

SCREENER_PART = f""",
scr AS (
  SELECT symbol, row_pos,
    CASE sec_type WHEN 'ADRs' THEN 0 WHEN 'Foreign Ordinary Shares' THEN 1 ELSE 2 END AS ty,
    trim(upper(security_name)) AS exact_name, upper(security_name) AS upper_name,
    {_clean('security_name')} AS clean_sn
  FROM screener
),
hold AS (
  SELECT ticker, trim(upper(name)) AS o, clean_name AS c FROM named
  WHERE name IS NOT NULL AND trim(name) <> ''
),
scand AS (
  SELECT h.ticker, 1 AS tier, s.ty, s.row_pos, s.symbol FROM hold h JOIN scr s ON s.exact_name = h.o
  UNION ALL
  SELECT h.ticker, 2, s.ty, s.row_pos, s.symbol FROM hold h JOIN scr s ON contains(s.upper_name, h.o)
  UNION ALL
  SELECT h.ticker, 3, s.ty, s.row_pos, s.symbol FROM hold h JOIN scr s ON s.clean_sn = h.c
  WHERE h.c <> '' AND h.c <> h.o
  UNION ALL
  SELECT h.ticker, 4, s.ty, s.row_pos, s.symbol FROM hold h JOIN scr s ON contains(s.clean_sn, h.c)
  WHERE h.c <> ''
),
best_scr AS (
  SELECT ticker, arg_min(symbol, (tier, ty, row_pos)) AS us_ticker, min(tier) AS tier
  FROM scand GROUP BY ticker
),
by_scr AS (
  SELECT u.ticker, b.us_ticker, CAST(b.tier AS INTEGER) AS tier
  FROM uniq u LEFT JOIN best_scr b USING (ticker)
)"""

DIRECTORY_CTE = CLEAN_CTE + DIRECTORY_PART
SCREENER_CTE = CLEAN_CTE + SCREENER_PART

INGEST_HOLDINGS_SQL = "WITH " + PARSED_CTE + """
SELECT fund, line_no, ticker, name FROM parsed"""

UNIQUE_HOLDINGS_SQL = "WITH " + UNIQUE_CTE + """
SELECT ticker, name, fund FROM uniq"""

NORMALIZE_COMPANY_NAME_SQL = "WITH " + CLEAN_CTE + """
SELECT ticker, name, clean_name FROM named"""

RESOLVE_BY_DIRECTORY_SQL = "WITH " + DIRECTORY_CTE + """
SELECT ticker, us_ticker, query_tier, match_tier FROM by_dir"""

RESOLVE_BY_SCREENER_SQL = "WITH " + SCREENER_CTE + """
SELECT ticker, us_ticker, tier FROM by_scr"""

BUILD_UNIVERSE_SQL = "WITH " + CLEAN_CTE + DIRECTORY_PART + SCREENER_PART + """
SELECT coalesce(d.us_ticker, s.us_ticker) AS ticker,
       min(CASE WHEN d.us_ticker IS NOT NULL THEN 'directory' ELSE 'screener' END) AS route
FROM by_dir d JOIN by_scr s USING (ticker)
WHERE coalesce(d.us_ticker, s.us_ticker) IS NOT NULL
GROUP BY 1"""

FALLBACK_CTE = """
bound AS (SELECT max(taken_at) AS as_of FROM fund_snapshots),
cand AS (
  SELECT fund, source, taken_at,
    CASE WHEN source = 'live'
         THEN list_filter(holdings, lambda h: h <> '' AND NOT contains(h, '%'))[1:50]
         ELSE holdings END AS holdings,
    CASE WHEN source = 'cache' AND taken_at > as_of - INTERVAL 7 DAY THEN 0
         WHEN source = 'live' THEN 1
         WHEN source = 'static' THEN 2 END AS priority
  FROM fund_snapshots, bound
  WHERE taken_at <= as_of
),
chosen AS (
  SELECT fund, source, taken_at, holdings FROM (
    SELECT *, row_number() OVER (PARTITION BY fund ORDER BY priority, taken_at DESC) AS rn
    FROM cand WHERE priority IS NOT NULL AND len(holdings) > 0)
  WHERE rn = 1
)"""

HOLDINGS_FALLBACK_SQL = "WITH " + FALLBACK_CTE + """
SELECT * FROM chosen"""

DISCOVER_UNIVERSE_SQL = "WITH " + FALLBACK_CTE + """
SELECT DISTINCT ticker FROM (SELECT unnest(holdings) AS ticker FROM chosen)
WHERE ticker <> '' ORDER BY ticker"""


def _segment_case() -> str:
    parts = []
    for name, words in SEGMENT_KEYWORDS:
        cond = " OR ".join(f"contains(upper(ticker), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " ELSE 'other' END"


CLASSIFY_SEGMENT_SQL = f"""
SELECT ticker, {_segment_case()} AS segment FROM (SELECT DISTINCT ticker FROM bars)"""

EARNINGS_CTE = r"""
quarters AS (
  SELECT fetch_id, ticker, CAST(i - 1 AS INTEGER) AS quarter_pos, quarterlyEarnings[i] AS q
  FROM (SELECT *, generate_subscripts(quarterlyEarnings, 1) AS i FROM earnings_reports)
  WHERE i <= 8
),
earnings AS (
  SELECT fetch_id, quarter_pos, ticker,
    coalesce(CAST(try_strptime(q.fiscalDateEnding, '%Y-%m-%d') AS DATE),
             CAST(try_strptime(q.fiscalDateEnding, '%Y/%m/%d') AS DATE)) AS fiscal_date,
    coalesce(CAST(try_strptime(q.reportedDate, '%Y-%m-%d') AS DATE),
             CAST(try_strptime(q.reportedDate, '%Y/%m/%d') AS DATE)) AS reported_date,
    CAST(trim(q.reportedEPS) AS DOUBLE) AS reported_eps,
    CAST(trim(q.estimatedEPS) AS DOUBLE) AS estimated_eps
  FROM quarters
  WHERE regexp_full_match(q.reportedEPS, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*')
    AND regexp_full_match(q.estimatedEPS, '\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*')
)"""

INGEST_EARNINGS_SQL = "WITH " + EARNINGS_CTE + """
SELECT * FROM earnings"""

EARNINGS_SURPRISE_SQL = "WITH " + EARNINGS_CTE + """,
s AS (
  SELECT *, reported_eps - estimated_eps AS surprise,
    CASE WHEN estimated_eps = 0 THEN 0.0
         ELSE 100.0 * (reported_eps - estimated_eps) / abs(estimated_eps) END AS surprise_pct
  FROM earnings
)
SELECT fetch_id, quarter_pos, ticker, reported_date, surprise, surprise_pct,
  'Earnings: Reported EPS $' || CAST(reported_eps AS VARCHAR) || ' vs Estimate $'
    || CAST(estimated_eps AS VARCHAR) || ', surprise ' || format('{:.1f}', surprise_pct) || '%'
    AS text
FROM s"""

RECENT_EARNINGS_DATES_SQL = "WITH " + EARNINGS_CTE + """
SELECT ticker, earnings_date, CAST(rank AS INTEGER) AS rank FROM (
  SELECT ticker, earnings_date,
    row_number() OVER (PARTITION BY ticker ORDER BY earnings_date DESC) AS rank
  FROM (SELECT DISTINCT ticker, reported_date AS earnings_date FROM earnings
        WHERE reported_date IS NOT NULL))
WHERE rank <= 8"""

STATEMENTS = {
    "ingest_holdings": INGEST_HOLDINGS_SQL,
    "unique_holdings": UNIQUE_HOLDINGS_SQL,
    "normalize_company_name": NORMALIZE_COMPANY_NAME_SQL,
    "resolve_by_directory": RESOLVE_BY_DIRECTORY_SQL,
    "resolve_by_screener": RESOLVE_BY_SCREENER_SQL,
    "build_universe": BUILD_UNIVERSE_SQL,
    "holdings_fallback": HOLDINGS_FALLBACK_SQL,
    "discover_universe": DISCOVER_UNIVERSE_SQL,
    "classify_segment": CLASSIFY_SEGMENT_SQL,
    "ingest_earnings": INGEST_EARNINGS_SQL,
    "earnings_surprise": EARNINGS_SURPRISE_SQL,
    "recent_earnings_dates": RECENT_EARNINGS_DATES_SQL,
}
