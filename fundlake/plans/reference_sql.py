"""Reference SQL (DuckDB dialect) for the jobs whose result it can state.

Each constant is a complete query over the landed tables registered as views
under their table names (fund_transactions, company_transactions,
extract_lines, holidays, country_aliases). They are written independently of
the Spark plans — dense day spines, ``ASOF JOIN``s and ranking windows where
the jobs use sparse series and grouped aggregates — so that comparing the
two tests the plans. Ratios are computed exactly on integer cents with
explicit half-away-from-zero rounding, because DuckDB divides decimals as
doubles."""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_DATE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def _num(col: str, scale: int) -> str:
    clean = f"regexp_replace({col}, '[, ]', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({clean}, '{_NUMBER}') "
        f"THEN TRY_CAST({clean} AS DECIMAL(18,{scale})) END"
    )


def _date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_DATE}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


def _key(date_col: str, fallback: str = "'_UNKNOWN'") -> str:
    return (
        f"CASE WHEN {date_col} BETWEEN DATE '2020-01-01' AND DATE '2035-12-31' "
        f"THEN md5(strftime({date_col}, '%Y-%m-%d')) ELSE {fallback} END"
    )


def _ratio(num: str, den: str) -> str:
    """num / den (both money) rounded half away from zero to 10 places, as
    DECIMAL(38,10), NULL on a zero or NULL denominator."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = (
        f"sign({n}) * sign({d}) * ((2 * abs({n}) * CAST(10000000000 AS HUGEINT) + abs({d})) "
        f"// (2 * abs({d})))"
    )
    return (
        f"CASE WHEN ({den}) IS NOT NULL AND ({den}) <> 0 AND ({num}) IS NOT NULL "
        f"THEN CAST({q} AS DECIMAL(28,0)) * CAST(0.0000000001 AS DECIMAL(10,10)) END"
    )


def _cents(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


STAGED_FUND = f"""staged_fund AS (
  SELECT trim(fund_name, ' ') AS fund_name,
         {_num('fund_size', 2)} AS fund_size,
         upper(trim(transaction_type, ' ')) AS transaction_type,
         {_num('transaction_index', 6)} AS transaction_index,
         {_date('transaction_date')} AS transaction_date,
         {_num('transaction_amount', 2)} AS transaction_amount,
         trim(sector, ' ') AS sector, trim(country, ' ') AS country, trim(region, ' ') AS region,
         received_at
  FROM fund_transactions)"""

STAGED_COMPANY = f"""staged_company AS (
  SELECT trim(fund_name, ' ') AS fund_name,
         trim(company_id, ' ') AS company_id,
         trim(company_name, ' ') AS company_name,
         upper(trim(transaction_type, ' ')) AS transaction_type,
         {_num('transaction_index', 6)} AS transaction_index,
         {_date('transaction_date')} AS transaction_date,
         {_num('transaction_amount', 2)} AS transaction_amount,
         trim(sector, ' ') AS sector, trim(country, ' ') AS country, trim(region, ' ') AS region,
         received_at
  FROM company_transactions)"""

FUND_VALUATIONS_CTE = """fund_vals AS (
  SELECT fund_name, valuation_date, valuation_amount FROM (
    SELECT upper(fund_name) AS fund_name, transaction_date AS valuation_date,
           transaction_amount AS valuation_amount,
           row_number() OVER (PARTITION BY upper(fund_name), transaction_date
                              ORDER BY transaction_index DESC NULLS LAST,
                                       transaction_amount DESC NULLS LAST) AS rn
    FROM staged_fund
    WHERE transaction_type = 'VALUATION' AND transaction_date IS NOT NULL
      AND fund_name IS NOT NULL AND fund_name <> '')
  WHERE rn = 1)"""


def _company_vals_cte(order: str) -> str:
    return f"""company_vals AS (
  SELECT fund_name, company_id, company_name, valuation_date, valuation_amount FROM (
    SELECT upper(fund_name) AS fund_name, upper(company_id) AS company_id, company_name,
           transaction_date AS valuation_date, transaction_amount AS valuation_amount,
           row_number() OVER (PARTITION BY upper(fund_name), upper(company_id), transaction_date
                              ORDER BY {order}) AS rn
    FROM staged_company
    WHERE transaction_type = 'VALUATION' AND transaction_date IS NOT NULL
      AND fund_name IS NOT NULL AND fund_name <> ''
      AND company_id IS NOT NULL AND company_id <> '')
  WHERE rn = 1)"""


COMPANY_VALUATIONS_CTE = _company_vals_cte(
    "transaction_index ASC NULLS LAST, transaction_amount DESC NULLS LAST, company_name ASC NULLS LAST"
)

FLOWS_CTE = """flows AS (
  SELECT upper(fund_name) AS fund_name, transaction_date AS flow_date,
         CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS net_flow
  FROM staged_fund
  WHERE transaction_type IN ('CALL', 'DISTRIBUTION') AND transaction_date IS NOT NULL
    AND fund_name IS NOT NULL AND fund_name <> ''
  GROUP BY 1, 2)"""

COMMITMENTS_CTE = """commitments AS (
  SELECT upper(fund_name) AS fund_name, transaction_date AS commitment_date,
         CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS committed_amount
  FROM staged_fund
  WHERE transaction_type = 'COMMITMENT' AND transaction_date IS NOT NULL
    AND fund_name IS NOT NULL AND fund_name <> ''
  GROUP BY 1, 2)"""

SIZES_CTE = """sizes AS (
  SELECT upper(fund_name) AS fund_name, max(fund_size) AS fund_size_latest
  FROM staged_fund WHERE fund_name IS NOT NULL AND fund_name <> '' GROUP BY 1)"""


def _daily_nav_cte(same_day_flows: bool = True) -> str:
    flow_cond = "" if same_day_flows else " AND s.d > a.anchor"
    return f"""nav_spine AS (
  SELECT fund_name, CAST(unnest(generate_series(min(valuation_date), DATE '2035-12-31', INTERVAL 1 DAY)) AS DATE) AS d
  FROM fund_vals GROUP BY fund_name),
anchored AS (
  SELECT s.fund_name, s.d, v.valuation_date AS anchor, v.valuation_amount
  FROM nav_spine s ASOF JOIN fund_vals v ON s.fund_name = v.fund_name AND s.d >= v.valuation_date),
daily AS (
  SELECT a.fund_name, a.d AS nav_date, a.anchor AS valuation_date_anchor, a.valuation_amount,
         CAST(sum(CASE WHEN f.net_flow IS NOT NULL{flow_cond.replace('s.d', 'a.d')} THEN f.net_flow ELSE 0 END)
              OVER (PARTITION BY a.fund_name, a.anchor ORDER BY a.d
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS flows_cum_from_anchor
  FROM anchored a LEFT JOIN flows f ON f.fund_name = a.fund_name AND f.flow_date = a.d),
daily_nav AS (
  SELECT *, CAST(valuation_amount + flows_cum_from_anchor AS DECIMAL(28,2)) AS nav,
         nav_date = DATE '2035-12-31' AS is_current
  FROM daily)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_FUND_NAV_BODY = """SELECT md5(fund_name) AS fund_key, {k1} AS nav_date_key, {k2} AS valuation_date_anchor_key,
       fund_name, nav_date, valuation_date_anchor, nav
FROM (SELECT fund_name, valuation_date_anchor, nav, min(nav_date) AS nav_date
      FROM daily_nav GROUP BY fund_name, valuation_date_anchor, nav)""".format(
    k1=_key("nav_date"), k2=_key("valuation_date_anchor")
)

STAGE_FUND_EVENTS_SQL = _with(STAGED_FUND) + """SELECT fund_name, fund_size, transaction_type,
  transaction_index, transaction_date, transaction_amount, sector, country, region FROM staged_fund"""

STAGE_COMPANY_EVENTS_SQL = _with(STAGED_COMPANY) + """SELECT fund_name, company_id, company_name,
  transaction_type, transaction_index, transaction_date, transaction_amount, sector, country, region
  FROM staged_company"""

FUND_VALUATIONS_SQL = _with(STAGED_FUND, FUND_VALUATIONS_CTE) + "SELECT * FROM fund_vals"

FUND_VALUATIONS_BY_AMOUNT_SQL = _with(STAGED_FUND) + """SELECT upper(fund_name) AS fund_name,
  transaction_date AS valuation_date, max(transaction_amount) AS valuation_amount
FROM staged_fund
WHERE transaction_type = 'VALUATION' AND transaction_date IS NOT NULL AND fund_name IS NOT NULL AND fund_name <> ''
GROUP BY 1, 2"""

COMPANY_VALUATIONS_SQL = _with(STAGED_COMPANY, COMPANY_VALUATIONS_CTE) + "SELECT * FROM company_vals"

COMPANY_VALUATIONS_BY_AMOUNT_SQL = _with(
    STAGED_COMPANY,
    _company_vals_cte(
        "transaction_amount DESC NULLS LAST, transaction_index ASC NULLS LAST, company_name ASC NULLS LAST"
    ),
) + "SELECT * FROM company_vals"

VALUATION_INTERVALS_SQL = _with(STAGED_FUND, FUND_VALUATIONS_CTE) + """SELECT fund_name, valuation_date,
  valuation_amount, lead(valuation_date) OVER (PARTITION BY fund_name ORDER BY valuation_date) AS next_valuation_date
FROM fund_vals"""

DAILY_NET_FLOWS_SQL = _with(STAGED_FUND, FLOWS_CTE) + "SELECT * FROM flows"
DAILY_COMMITMENTS_SQL = _with(STAGED_FUND, COMMITMENTS_CTE) + "SELECT * FROM commitments"
FUND_SIZE_LATEST_SQL = _with(STAGED_FUND, SIZES_CTE) + "SELECT * FROM sizes"

FUND_CASH_FLOW_SUMMARY_SQL = _with(STAGED_FUND) + """SELECT upper(fund_name) AS fund_name,
  CAST(coalesce(sum(CASE WHEN transaction_type = 'COMMITMENT' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS committed,
  CAST(coalesce(sum(CASE WHEN transaction_type = 'CALL' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS called,
  CAST(coalesce(sum(CASE WHEN transaction_type = 'DISTRIBUTION' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS distributed,
  min(transaction_date) AS first_event_date, max(transaction_date) AS last_event_date, count(*) AS events
FROM staged_fund WHERE fund_name IS NOT NULL AND fund_name <> '' GROUP BY 1"""

_NAV_CTES = (STAGED_FUND, FUND_VALUATIONS_CTE, FLOWS_CTE)

FUND_NAV_DAILY_SQL = _with(*_NAV_CTES, _daily_nav_cte()) + """SELECT fund_name, nav_date,
  valuation_date_anchor, valuation_amount, flows_cum_from_anchor, nav, is_current FROM daily_nav"""

FUND_NAV_DAILY_NEXT_DAY_FLOWS_SQL = _with(*_NAV_CTES, _daily_nav_cte(False)) + """SELECT fund_name, nav_date,
  valuation_date_anchor, valuation_amount, flows_cum_from_anchor, nav, is_current FROM daily_nav"""

FUND_NAV_SQL = _with(*_NAV_CTES, _daily_nav_cte()) + _FUND_NAV_BODY
FUND_NAV_NEXT_DAY_FLOWS_SQL = _with(*_NAV_CTES, _daily_nav_cte(False)) + _FUND_NAV_BODY

FUND_NAV_ON_TRANSACTION_DATES_SQL = _with(*_NAV_CTES, _daily_nav_cte()) + """SELECT n.fund_name, n.nav_date,
  n.valuation_date_anchor, n.nav
FROM daily_nav n
WHERE EXISTS (SELECT 1 FROM fund_vals v WHERE v.fund_name = n.fund_name AND v.valuation_date = n.nav_date)
   OR EXISTS (SELECT 1 FROM flows f WHERE f.fund_name = n.fund_name AND f.flow_date = n.nav_date)"""

FUND_NAV_AS_OF_SQL = _with(*_NAV_CTES, _daily_nav_cte()) + """SELECT fund_name, nav_date AS report_date,
  valuation_date_anchor, nav FROM daily_nav WHERE nav_date = DATE '2025-12-31'"""

FUND_NAV_QUARTER_END_SQL = _with(*_NAV_CTES, _daily_nav_cte()) + """SELECT fund_name, nav_date AS quarter_end,
  valuation_date_anchor, nav FROM daily_nav
WHERE nav_date <= DATE '2026-06-30' AND nav_date = last_day(nav_date) AND month(nav_date) IN (3, 6, 9, 12)"""

_SPINE_CTE = """spine AS (
  SELECT f.fund_name,
         CAST(unnest(generate_series(coalesce(b.lo, DATE '2026-06-30'), coalesce(b.hi, DATE '2026-06-30'),
                                     INTERVAL 1 DAY)) AS DATE) AS asof_date
  FROM (SELECT DISTINCT upper(fund_name) AS fund_name FROM staged_fund
        WHERE fund_name IS NOT NULL AND fund_name <> '') f
  LEFT JOIN (SELECT upper(fund_name) AS fund_name, min(transaction_date) AS lo, max(transaction_date) AS hi
             FROM staged_fund WHERE transaction_type = 'COMMITMENT' AND transaction_date IS NOT NULL
               AND fund_name IS NOT NULL AND fund_name <> '' GROUP BY 1) b
  ON b.fund_name = f.fund_name)"""

OWNERSHIP_CTE = f"""ownership AS (
  SELECT s.fund_name, s.asof_date,
         {_ratio('(SELECT coalesce(sum(c.committed_amount), 0) FROM commitments c WHERE c.fund_name = s.fund_name AND c.commitment_date <= s.asof_date)', 'z.fund_size_latest')} AS ownership_pct
  FROM spine s JOIN sizes z ON z.fund_name = s.fund_name)"""

_OWN_CTES = (STAGED_FUND, COMMITMENTS_CTE, SIZES_CTE, _SPINE_CTE, OWNERSHIP_CTE)

COMMITMENT_SPINE_SQL = _with(STAGED_FUND, _SPINE_CTE) + "SELECT fund_name, asof_date FROM spine"
FUND_OWNERSHIP_SQL = _with(*_OWN_CTES) + "SELECT fund_name, asof_date, ownership_pct FROM ownership"

FUND_OWNERSHIP_AS_OF_SQL = _with(*_OWN_CTES) + """SELECT fund_name, DATE '2025-12-31' AS report_date,
  asof_date, ownership_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY fund_name ORDER BY asof_date DESC) AS rn
  FROM ownership WHERE asof_date <= DATE '2025-12-31') WHERE rn = 1"""

OWNERSHIP_OUT_OF_RANGE_SQL = _with(*_OWN_CTES) + """SELECT fund_name, asof_date, ownership_pct FROM ownership
WHERE ownership_pct IS NOT NULL AND (ownership_pct < 0 OR ownership_pct > 1)"""

DIM_FUNDS_CTE = """dim_funds AS (
  SELECT '_UNKNOWN' AS fund_key, 'UNKNOWN' AS fund_name, CAST(NULL AS DECIMAL(18,2)) AS fund_size_latest,
         CAST(NULL AS VARCHAR) AS sector, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS region
  UNION ALL
  SELECT md5(upper(fund_name)), upper(fund_name), max(fund_size), max(sector), max(country), max(region)
  FROM staged_fund WHERE fund_name IS NOT NULL AND fund_name <> '' GROUP BY upper(fund_name))"""

DIM_COMPANY_CTE = """dim_company AS (
  SELECT '_UNKNOWN' AS company_key, 'UNKNOWN' AS company_id, 'UNKNOWN' AS company_name,
         CAST(NULL AS VARCHAR) AS sector, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS region
  UNION ALL
  SELECT md5(upper(company_id)), upper(company_id), max(company_name), max(sector), max(country), max(region)
  FROM staged_company WHERE company_id IS NOT NULL AND company_id <> '' GROUP BY upper(company_id))"""

DIM_FUNDS_SQL = _with(STAGED_FUND, DIM_FUNDS_CTE) + "SELECT * FROM dim_funds"
DIM_COMPANY_SQL = _with(STAGED_COMPANY, DIM_COMPANY_CTE) + "SELECT * FROM dim_company"

_CALENDAR_CTE = """cal AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2020-01-01', DATE '2035-12-31', INTERVAL 1 DAY) t(d)),
hol AS (SELECT DISTINCT holiday_date FROM holidays),
biz AS (
  SELECT c.date, isodow(c.date) IN (6, 7) AS is_weekend, h.holiday_date IS NOT NULL AS is_holiday,
         NOT (isodow(c.date) IN (6, 7) OR h.holiday_date IS NOT NULL) AS is_business_day
  FROM cal c LEFT JOIN hol h ON h.holiday_date = c.date),
ranked AS (
  SELECT *,
    CASE WHEN is_business_day THEN CAST(count(*) FILTER (WHERE is_business_day) OVER (
      PARTITION BY year(date), month(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) END AS ordinal,
    max(CASE WHEN is_business_day THEN date END) OVER (PARTITION BY year(date), month(date)) AS last_biz
  FROM biz)"""

DIM_DATE_WITH_HOLIDAYS_SQL = _with(_CALENDAR_CTE) + """SELECT '_UNKNOWN' AS date_key, CAST(NULL AS DATE) AS date,
  false AS is_weekend, false AS is_holiday, false AS is_business_day, CAST(NULL AS INTEGER) AS business_day_of_month,
  false AS is_last_business_day_of_month
UNION ALL
SELECT md5(strftime(date, '%Y-%m-%d')), date, is_weekend, is_holiday, is_business_day, ordinal,
  coalesce(date = last_biz, false) FROM ranked"""

BUSINESS_DAY_CALENDAR_NUMBERING_SQL = _with(_CALENDAR_CTE) + """SELECT date, is_business_day,
  CASE WHEN is_business_day THEN CAST(day(date) AS INTEGER) END AS business_day_of_month,
  coalesce(date = last_biz, false) AS is_last_business_day_of_month FROM ranked"""

# Company NAV: ownership as of each valuation date by ASOF JOIN on the dense
# ownership days; Method 2 from the fund NAV computed on the dense spine.
_ASOF_OWN_CTE = """own_asof AS (
  SELECT v.*, o.asof_date, o.ownership_pct
  FROM company_vals v ASOF JOIN ownership o ON o.fund_name = v.fund_name AND v.valuation_date >= o.asof_date)"""

_FUND_NAV_CTE = """fund_nav AS (
  SELECT fund_name, valuation_date_anchor, nav, min(nav_date) AS nav_date
  FROM daily_nav GROUP BY fund_name, valuation_date_anchor, nav)"""

_SCALE_CTE = f"""scale AS (
  SELECT t.fund_name, t.nav_date, n.nav, t.total_valuation,
         {_ratio('n.nav', 't.total_valuation')} AS scale_to_fund
  FROM (SELECT fund_name, valuation_date AS nav_date, CAST(sum(valuation_amount) AS DECIMAL(28,2)) AS total_valuation
        FROM company_vals GROUP BY 1, 2) t
  JOIN fund_nav n ON n.fund_name = t.fund_name AND n.nav_date = t.nav_date)"""

_COMPANY_CTES = (
    STAGED_FUND, STAGED_COMPANY, COMPANY_VALUATIONS_CTE, COMMITMENTS_CTE, SIZES_CTE, _SPINE_CTE,
    OWNERSHIP_CTE, FUND_VALUATIONS_CTE, FLOWS_CTE, _daily_nav_cte(), _FUND_NAV_CTE, _SCALE_CTE,
    DIM_FUNDS_CTE,
)

_M1_CTE = f"""m1 AS (
  SELECT coalesce(df.fund_key, '_UNKNOWN') AS fund_key, md5(a.company_id) AS company_key,
         {_key('a.valuation_date')} AS nav_date_key,
         a.fund_name, a.company_id, a.company_name, a.valuation_date AS nav_date,
         CASE WHEN a.ownership_pct > 1 THEN CAST(1 AS DECIMAL(19,10)) ELSE a.ownership_pct END AS ownership_pct,
         a.valuation_amount
  FROM own_asof a LEFT JOIN dim_funds df ON df.fund_name = a.fund_name AND df.fund_key <> '_UNKNOWN'),
m1_fact AS (
  SELECT *, {_cents('valuation_amount * ownership_pct')} AS company_nav,
         coalesce(nav_date = max(nav_date) OVER (PARTITION BY fund_name, company_id), false) AS is_current_company
  FROM m1)"""

_M2_CTE = f"""m2_fact AS (
  SELECT coalesce(df.fund_key, '_UNKNOWN') AS fund_key, md5(v.company_id) AS company_key,
         {_key('v.valuation_date')} AS nav_date_key,
         v.fund_name, v.company_id, v.company_name, v.valuation_date AS nav_date, s.scale_to_fund,
         v.valuation_amount, {_cents('v.valuation_amount * s.scale_to_fund')} AS company_nav,
         coalesce(v.valuation_date = max(v.valuation_date) OVER (PARTITION BY v.fund_name, v.company_id), false)
           AS is_current_company
  FROM company_vals v JOIN scale s ON s.fund_name = v.fund_name AND s.nav_date = v.valuation_date
  LEFT JOIN dim_funds df ON df.fund_name = v.fund_name AND df.fund_key <> '_UNKNOWN')"""

COMPANY_NAV_BY_OWNERSHIP_SQL = _with(*_COMPANY_CTES, _ASOF_OWN_CTE, _M1_CTE) + """SELECT fund_key, company_key,
  nav_date_key, fund_name, company_id, company_name, nav_date, ownership_pct, valuation_amount, company_nav,
  is_current_company FROM m1_fact"""

COMPANY_NAV_BY_OWNERSHIP_ALL_PRIOR_SQL = _with(*_COMPANY_CTES) + f"""SELECT *,
  coalesce(nav_date = max(nav_date) OVER (PARTITION BY fund_name, company_id), false) AS is_current_company
FROM (
  SELECT coalesce(df.fund_key, '_UNKNOWN') AS fund_key, md5(v.company_id) AS company_key,
         {_key('v.valuation_date')} AS nav_date_key, v.fund_name, v.company_id, v.company_name,
         v.valuation_date AS nav_date, o.asof_date,
         CASE WHEN o.ownership_pct > 1 THEN CAST(1 AS DECIMAL(19,10)) ELSE o.ownership_pct END AS ownership_pct,
         v.valuation_amount,
         {_cents('v.valuation_amount * CASE WHEN o.ownership_pct > 1 THEN CAST(1 AS DECIMAL(19,10)) ELSE o.ownership_pct END')}
           AS company_nav
  FROM company_vals v JOIN ownership o ON o.fund_name = v.fund_name AND o.asof_date <= v.valuation_date
  LEFT JOIN dim_funds df ON df.fund_name = v.fund_name AND df.fund_key <> '_UNKNOWN')"""

FUND_SCALE_FACTORS_SQL = _with(*_COMPANY_CTES) + "SELECT * FROM scale"

COMPANY_NAV_BY_ALLOCATION_SQL = _with(*_COMPANY_CTES, _M2_CTE) + "SELECT * FROM m2_fact"


def _comparison(own_join: str) -> str:
    return _with(*_COMPANY_CTES) + f"""SELECT *, coalesce(nav_date = max(nav_date) OVER (PARTITION BY fund_name, company_id), false)
    AS is_current_company FROM (
  SELECT df.fund_key, md5(v.company_id) AS company_key, {_key('v.valuation_date', 'NULL')} AS nav_date_key,
         v.fund_name, v.company_id, v.company_name, v.valuation_date AS nav_date, o.ownership_pct,
         v.valuation_amount, {_cents('v.valuation_amount * o.ownership_pct')} AS company_nav_m1,
         s.scale_to_fund, {_cents('v.valuation_amount * s.scale_to_fund')} AS company_nav_m2
  FROM company_vals v {own_join}
  LEFT JOIN scale s ON s.fund_name = v.fund_name AND s.nav_date = v.valuation_date
  LEFT JOIN dim_funds df ON df.fund_name = v.fund_name AND df.fund_key <> '_UNKNOWN')"""


COMPANY_NAV_COMPARISON_SQL = _comparison(
    "JOIN ownership o ON o.fund_name = v.fund_name AND o.asof_date = v.valuation_date"
)
COMPANY_NAV_COMPARISON_ASOF_SQL = _comparison(
    "ASOF JOIN ownership o ON o.fund_name = v.fund_name AND v.valuation_date >= o.asof_date"
)

RECONCILE_ALLOCATION_SQL = _with(*_COMPANY_CTES, _M2_CTE) + """SELECT a.fund_name, a.nav_date, a.companies,
  a.allocated_nav, CAST(n.nav AS DECIMAL(28,2)) AS fund_nav,
  CAST(a.allocated_nav - n.nav AS DECIMAL(29,2)) AS difference,
  abs(a.allocated_nav - n.nav) <= 0.005 * a.companies + 0.00000000005 * abs(a.total) AS reconciles
FROM (SELECT fund_name, nav_date, count(*) AS companies, coalesce(sum(valuation_amount), 0) AS total, CAST(sum(company_nav) AS DECIMAL(28,2)) AS allocated_nav
      FROM m2_fact GROUP BY 1, 2) a
LEFT JOIN fund_nav n ON n.fund_name = a.fund_name AND n.nav_date = a.nav_date"""

_HOLDINGS_CTE = """holdings AS (
  SELECT m.fund_name, m.company_id, m.company_name, m.nav_date, m.ownership_pct, m.company_nav,
         dc.sector, dc.country, dc.region
  FROM m1_fact m LEFT JOIN dim_company dc ON dc.company_id = m.company_id AND dc.company_key <> '_UNKNOWN'
  WHERE m.is_current_company)"""

_HOLDING_CTES = (*_COMPANY_CTES, DIM_COMPANY_CTE, _ASOF_OWN_CTE, _M1_CTE, _HOLDINGS_CTE)

CURRENT_COMPANY_HOLDINGS_SQL = _with(*_HOLDING_CTES) + "SELECT * FROM holdings"

COMPANY_EXPOSURE_SQL = _with(*_HOLDING_CTES) + """SELECT h.company_id, max(dc.company_name) AS company_name,
  count(*) AS funds, CAST(sum(h.company_nav) AS DECIMAL(28,2)) AS company_nav
FROM holdings h LEFT JOIN dim_company dc ON dc.company_id = h.company_id AND dc.company_key <> '_UNKNOWN'
GROUP BY h.company_id"""

PORTFOLIO_NAV_BY_SECTOR_SQL = _with(*_HOLDING_CTES) + """SELECT sector, count(*) AS holdings,
  CAST(sum(company_nav) AS DECIMAL(28,2)) AS company_nav FROM holdings GROUP BY sector"""

PORTFOLIO_NAV_BY_COUNTRY_SQL = _with(*_HOLDING_CTES) + """SELECT CASE WHEN a.alias IS NOT NULL THEN a.canonical
  ELSE h.country END AS country, count(*) AS holdings, CAST(sum(h.company_nav) AS DECIMAL(28,2)) AS company_nav
FROM holdings h LEFT JOIN country_aliases a ON a.alias = h.country GROUP BY 1"""

FUND_NAV_BY_REGION_SQL = _with(*_NAV_CTES, _daily_nav_cte(), DIM_FUNDS_CTE) + """SELECT d.region, count(*) AS funds,
  CAST(sum(n.nav) AS DECIMAL(28,2)) AS nav
FROM daily_nav n LEFT JOIN dim_funds d ON d.fund_name = n.fund_name AND d.fund_key <> '_UNKNOWN'
WHERE n.nav_date = DATE '2025-12-31' GROUP BY d.region"""

DROPPED_COMPANY_VALUATIONS_SQL = _with(*_COMPANY_CTES, _ASOF_OWN_CTE, _M1_CTE, _M2_CTE) + """SELECT * FROM (
  SELECT v.fund_name, v.company_id, v.valuation_date, v.valuation_amount,
         EXISTS (SELECT 1 FROM m1_fact m WHERE m.fund_name = v.fund_name AND m.company_id = v.company_id
                 AND m.nav_date = v.valuation_date) AS in_method_1,
         EXISTS (SELECT 1 FROM m2_fact m WHERE m.fund_name = v.fund_name AND m.company_id = v.company_id
                 AND m.nav_date = v.valuation_date) AS in_method_2
  FROM company_vals v) WHERE NOT (in_method_1 AND in_method_2)"""

FACT_GRAIN_DUPLICATES_SQL = _with(*_COMPANY_CTES, _ASOF_OWN_CTE, _M1_CTE) + """SELECT fund_key, company_key,
  nav_date_key, count(*) AS rows FROM m1_fact GROUP BY 1, 2, 3 HAVING count(*) > 1"""

COMPANY_ROWS_WITHOUT_FUND_SQL = _with(STAGED_FUND, STAGED_COMPANY, DIM_FUNDS_CTE) + """SELECT upper(c.fund_name) AS fund_name,
  count(*) AS rows,
  count(DISTINCT CASE WHEN c.company_id IS NOT NULL AND c.company_id <> '' THEN upper(c.company_id) END) AS companies
FROM staged_company c
WHERE c.fund_name IS NOT NULL AND c.fund_name <> ''
  AND upper(c.fund_name) NOT IN (SELECT fund_name FROM dim_funds WHERE fund_key <> '_UNKNOWN')
GROUP BY 1"""

MISSING_REQUIRED_VALUES_SQL = """SELECT 'fund_transactions' AS table_name, c AS column_name, n AS failures FROM (
  SELECT 'fund_name' AS c, count(*) FILTER (WHERE fund_name IS NULL) AS n FROM fund_transactions
  UNION ALL SELECT 'fund_size', count(*) FILTER (WHERE fund_size IS NULL) FROM fund_transactions
  UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM fund_transactions
  UNION ALL SELECT 'transaction_amount', count(*) FILTER (WHERE transaction_amount IS NULL) FROM fund_transactions)
UNION ALL
SELECT 'company_transactions', c, n FROM (
  SELECT 'company_name' AS c, count(*) FILTER (WHERE company_name IS NULL) AS n FROM company_transactions
  UNION ALL SELECT 'transaction_amount', count(*) FILTER (WHERE transaction_amount IS NULL) FROM company_transactions)"""


def _unparseable(table: str, column: str, scale: int | None) -> str:
    parsed = _date(column) if scale is None else _num(column, scale)
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, count(*) AS rows "
        f"FROM {table} WHERE {column} IS NOT NULL AND ({parsed}) IS NULL GROUP BY {column}"
    )


UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(
    [
        _unparseable("fund_transactions", "transaction_date", None),
        _unparseable("fund_transactions", "fund_size", 2),
        _unparseable("fund_transactions", "transaction_index", 6),
        _unparseable("fund_transactions", "transaction_amount", 2),
        _unparseable("company_transactions", "transaction_date", None),
        _unparseable("company_transactions", "transaction_amount", 2),
    ]
)

INVALID_TRANSACTION_TYPES_SQL = """SELECT 'fund_raw' AS check_name, transaction_type AS value, count(*) AS rows
FROM fund_transactions WHERE transaction_type IS NOT NULL
  AND transaction_type NOT IN ('Commitment', 'Valuation', 'Call', 'Distribution') GROUP BY 2
UNION ALL
SELECT 'company_raw', transaction_type, count(*) FROM company_transactions
WHERE transaction_type IS NOT NULL AND transaction_type <> 'Valuation' GROUP BY 2
UNION ALL
SELECT 'fund_staged', upper(trim(transaction_type, ' ')), count(*) FROM fund_transactions
WHERE transaction_type IS NOT NULL
  AND upper(trim(transaction_type, ' ')) NOT IN ('COMMITMENT', 'CALL', 'DISTRIBUTION', 'VALUATION') GROUP BY 2"""

CONFLICTING_COMPANY_NAMES_SQL = """SELECT company_id, count(DISTINCT company_name) AS name_variants
FROM company_transactions GROUP BY company_id HAVING count(DISTINCT company_name) > 1"""

VALUATION_CONFLICTS_SQL = _with(STAGED_FUND) + """SELECT * FROM (
  SELECT upper(fund_name) AS fund_name, transaction_date,
         count(*) FILTER (WHERE transaction_type = 'VALUATION') AS valuations,
         count(*) FILTER (WHERE transaction_type IN ('CALL', 'DISTRIBUTION')) AS flows,
         count(DISTINCT CASE WHEN transaction_type = 'VALUATION' THEN transaction_amount END) AS distinct_amounts
  FROM staged_fund WHERE transaction_date IS NOT NULL AND fund_name IS NOT NULL AND fund_name <> ''
  GROUP BY 1, 2)
WHERE valuations > 1 OR (valuations >= 1 AND flows >= 1)"""

FUND_ATTRIBUTE_DRIFT_SQL = _with(STAGED_FUND) + """SELECT * FROM (
  SELECT upper(fund_name) AS fund_name,
    count(DISTINCT fund_size) AS distinct_sizes, count(*) FILTER (WHERE fund_size IS NULL) AS missing_sizes,
    count(DISTINCT sector) AS distinct_sectors, count(*) FILTER (WHERE sector IS NULL OR sector = '') AS missing_sectors,
    count(DISTINCT country) AS distinct_countries, count(*) FILTER (WHERE country IS NULL OR country = '') AS missing_countries,
    count(DISTINCT region) AS distinct_regions, count(*) FILTER (WHERE region IS NULL OR region = '') AS missing_regions
  FROM staged_fund WHERE fund_name IS NOT NULL AND fund_name <> '' GROUP BY 1)
WHERE distinct_sizes > 1 OR missing_sizes > 0 OR distinct_sectors > 1 OR missing_sectors > 0
   OR distinct_countries > 1 OR missing_countries > 0 OR distinct_regions > 1 OR missing_regions > 0"""

COMPANY_ATTRIBUTE_DRIFT_SQL = _with(STAGED_COMPANY) + """SELECT * FROM (
  SELECT upper(company_id) AS company_id,
    count(DISTINCT company_name) AS distinct_names,
    count(*) FILTER (WHERE company_name IS NULL OR company_name IN ('', 'N/A')) AS missing_names,
    count(DISTINCT sector) AS distinct_sectors,
    count(*) FILTER (WHERE sector IS NULL OR sector IN ('', 'N/A')) AS missing_sectors,
    count(DISTINCT country) AS distinct_countries,
    count(*) FILTER (WHERE country IS NULL OR country IN ('', 'N/A')) AS missing_countries,
    count(DISTINCT region) AS distinct_regions,
    count(*) FILTER (WHERE region IS NULL OR region IN ('', 'N/A')) AS missing_regions
  FROM staged_company WHERE company_id IS NOT NULL AND company_id <> '' GROUP BY 1)
WHERE distinct_names > 1 OR missing_names > 0 OR distinct_sectors > 1 OR missing_sectors > 0
   OR distinct_countries > 1 OR missing_countries > 0 OR distinct_regions > 1 OR missing_regions > 0"""

CONFORM_COUNTRIES_SQL = """SELECT v.country, CASE WHEN a.alias IS NOT NULL THEN a.canonical ELSE v.country END
  AS canonical_country, a.alias IS NOT NULL AS matched, v.rows
FROM (SELECT country, count(*) AS rows FROM (
        SELECT trim(country, ' ') AS country FROM fund_transactions
        UNION ALL SELECT trim(country, ' ') FROM company_transactions)
      WHERE country IS NOT NULL GROUP BY 1) v
LEFT JOIN country_aliases a ON a.alias = v.country"""


def _late(table: str, extract: str) -> str:
    d = _date("transaction_date")
    return f"""SELECT '{extract}' AS extract, fund_name, count(*) AS late_rows, max(lag_days) AS max_lag_days,
  min(tx_date) AS earliest_late_date FROM (
  SELECT upper(trim(fund_name, ' ')) AS fund_name, {d} AS tx_date,
         CAST(date_diff('day', {d}, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lag_days
  FROM {table} WHERE fund_name IS NOT NULL AND trim(fund_name, ' ') <> '')
WHERE tx_date IS NOT NULL AND lag_days > 30 GROUP BY fund_name"""


LATE_ARRIVALS_SQL = _late("fund_transactions", "fund") + "\nUNION ALL\n" + _late("company_transactions", "company")


def _repeats(table: str, content: str) -> str:
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {content} FROM {table})) AS distinct_content,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
    - (SELECT count(*) FROM (SELECT DISTINCT {content} FROM {table})) AS resent_copies,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats"""


_FUND_CONTENT = ("fund_name, fund_size, transaction_type, transaction_index, transaction_date, "
                 "transaction_amount, sector, country, region")
_COMPANY_CONTENT = ("fund_name, company_id, company_name, transaction_type, transaction_index, transaction_date, "
                    "transaction_amount, sector, country, region, _c10, _c11")

REPEATED_EXTRACT_ROWS_SQL = (
    _repeats("fund_transactions", _FUND_CONTENT) + "\nUNION ALL\n" + _repeats("company_transactions", _COMPANY_CONTENT)
)

FEED_MONITOR_SQL = """WITH daily AS (
  SELECT 'fund' AS extract, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, count(*) AS rows
  FROM fund_transactions GROUP BY 1, 2
  UNION ALL
  SELECT 'company', CAST(timezone('UTC', received_at) AS DATE), count(*) FROM company_transactions GROUP BY 1, 2),
days AS (
  SELECT extract, CAST(unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY)) AS DATE) AS arrival_day
  FROM daily GROUP BY extract),
filled AS (
  SELECT d.extract, d.arrival_day, coalesce(x.rows, 0) AS rows
  FROM days d LEFT JOIN daily x ON x.extract = d.extract AND x.arrival_day = d.arrival_day),
stats AS (
  SELECT *,
    count(*) OVER w AS n_prev, avg(rows) OVER w AS m, stddev_samp(rows) OVER w AS s,
    max(CASE WHEN rows > 0 THEN arrival_day END) OVER (PARTITION BY extract ORDER BY arrival_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen
  FROM filled
  WINDOW w AS (PARTITION BY extract ORDER BY arrival_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT extract, arrival_day, rows, rows = 0 AS is_missing,
  CASE WHEN n_prev >= 28 THEN m END AS trailing_mean, CASE WHEN n_prev >= 28 THEN s END AS trailing_stddev,
  coalesce(n_prev >= 28 AND rows > m + 3 * s, false) AS is_spike,
  CAST(date_diff('day', last_seen, arrival_day) AS INTEGER) AS days_since_last
FROM stats"""

QUARANTINE_FUND_EVENTS_SQL = _with(STAGED_FUND) + """SELECT * FROM (
  SELECT fund_name, fund_size, transaction_type, transaction_index, transaction_date, transaction_amount,
         sector, country, region,
         list_filter([CASE WHEN fund_name IS NULL OR fund_name = '' THEN 'blank_fund' END,
                      CASE WHEN transaction_type IS NULL OR transaction_type NOT IN
                           ('COMMITMENT', 'CALL', 'DISTRIBUTION', 'VALUATION') THEN 'bad_type' END,
                      CASE WHEN transaction_date IS NULL THEN 'bad_date' END,
                      CASE WHEN transaction_amount IS NULL THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM staged_fund) WHERE len(reasons) > 0"""

STREAM_ARRIVAL_COUNTS_SQL = """SELECT extract, arrival_day, count(*) AS rows,
  count(*) FILTER (WHERE tx IS NULL) AS undated_rows,
  count(*) FILTER (WHERE date_diff('day', tx, arrival_day) > 30) AS late_rows
FROM (
  SELECT 'fund' AS extract, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, """ + _date(
    "transaction_date"
) + """ AS tx FROM fund_transactions
  UNION ALL
  SELECT 'company', CAST(timezone('UTC', received_at) AS DATE), """ + _date(
    "transaction_date"
) + """ FROM company_transactions)
GROUP BY 1, 2"""

ENRICH_FUND_EVENT_STREAM_SQL = _with(STAGED_FUND, DIM_FUNDS_CTE) + """SELECT coalesce(d.fund_key, '_UNKNOWN') AS fund_key,
  s.fund_name, s.fund_size, s.transaction_type, s.transaction_index, s.transaction_date, s.transaction_amount,
  s.sector, s.country, s.region, s.received_at
FROM staged_fund s LEFT JOIN dim_funds d ON d.fund_name = upper(s.fund_name) AND s.fund_name <> ''
  AND d.fund_key <> '_UNKNOWN'"""

ENRICH_COMPANY_VALUATION_STREAM_SQL = _with(STAGED_FUND, STAGED_COMPANY, DIM_FUNDS_CTE, DIM_COMPANY_CTE) + """SELECT
  coalesce(d.fund_key, '_UNKNOWN') AS fund_key, coalesce(c.company_key, '_UNKNOWN') AS company_key,
  s.fund_name, s.company_id, s.company_name, s.transaction_type, s.transaction_index, s.transaction_date,
  s.transaction_amount, s.sector, s.country, s.region, s.received_at
FROM staged_company s
LEFT JOIN dim_funds d ON d.fund_name = upper(s.fund_name) AND s.fund_name <> '' AND d.fund_key <> '_UNKNOWN'
LEFT JOIN dim_company c ON c.company_id = upper(s.company_id) AND s.company_id <> '' AND c.company_key <> '_UNKNOWN'"""

FUND_PERFORMANCE_MULTIPLES_SQL = _with(*_NAV_CTES, _daily_nav_cte()) + f"""SELECT s.fund_name,
  DATE '2025-12-31' AS report_date, s.committed, s.paid_in, CAST(s.committed - s.paid_in AS DECIMAL(29,2)) AS unfunded,
  s.distributed, n.nav,
  {_ratio('s.distributed', 's.paid_in')} AS dpi,
  {_ratio('n.nav', 's.paid_in')} AS rvpi,
  {_ratio('s.distributed + n.nav', 's.paid_in')} AS tvpi
FROM (SELECT upper(fund_name) AS fund_name,
        CAST(coalesce(sum(CASE WHEN transaction_type = 'COMMITMENT' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS committed,
        CAST(coalesce(sum(CASE WHEN transaction_type = 'CALL' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS paid_in,
        CAST(-coalesce(sum(CASE WHEN transaction_type = 'DISTRIBUTION' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS distributed
      FROM staged_fund
      WHERE fund_name IS NOT NULL AND fund_name <> '' AND transaction_date IS NOT NULL
        AND transaction_date <= DATE '2025-12-31'
        AND transaction_type IN ('COMMITMENT', 'CALL', 'DISTRIBUTION', 'VALUATION')
      GROUP BY 1) s
LEFT JOIN daily_nav n ON n.fund_name = s.fund_name AND n.nav_date = DATE '2025-12-31'"""

FUND_CASH_FLOW_BY_QUARTER_SQL = _with(STAGED_FUND) + f"""SELECT fund_name, quarter_end, committed, called, distributed,
  cumulative_committed, cumulative_called, cumulative_distributed,
  {_ratio('cumulative_called', 'cumulative_committed')} AS paid_in_ratio
FROM (
  SELECT g.fund_name, last_day(make_date(CAST(g.qe_year AS BIGINT), CAST(g.qe_month AS BIGINT), 1)) AS quarter_end,
         coalesce(s.committed, 0) AS committed, coalesce(s.called, 0) AS called,
         coalesce(s.distributed, 0) AS distributed,
         CAST(sum(coalesce(s.committed, 0)) OVER w AS DECIMAL(28,2)) AS cumulative_committed,
         CAST(sum(coalesce(s.called, 0)) OVER w AS DECIMAL(28,2)) AS cumulative_called,
         CAST(sum(coalesce(s.distributed, 0)) OVER w AS DECIMAL(28,2)) AS cumulative_distributed
  FROM (
    SELECT fund_name, q, q // 4 AS qe_year, (q % 4) * 3 + 3 AS qe_month FROM (
      SELECT fund_name, unnest(range(min(q), max(q) + 1)) AS q
      FROM (SELECT upper(fund_name) AS fund_name,
                   year(transaction_date) * 4 + quarter(transaction_date) - 1 AS q
            FROM staged_fund
            WHERE fund_name IS NOT NULL AND fund_name <> '' AND transaction_date IS NOT NULL
              AND transaction_type IN ('COMMITMENT', 'CALL', 'DISTRIBUTION'))
      GROUP BY fund_name)) g
  LEFT JOIN (
    SELECT upper(fund_name) AS fund_name, year(transaction_date) * 4 + quarter(transaction_date) - 1 AS q,
           CAST(coalesce(sum(CASE WHEN transaction_type = 'COMMITMENT' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS committed,
           CAST(coalesce(sum(CASE WHEN transaction_type = 'CALL' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS called,
           CAST(coalesce(sum(CASE WHEN transaction_type = 'DISTRIBUTION' THEN transaction_amount END), 0) AS DECIMAL(28,2)) AS distributed
    FROM staged_fund
    WHERE fund_name IS NOT NULL AND fund_name <> '' AND transaction_date IS NOT NULL
      AND transaction_type IN ('COMMITMENT', 'CALL', 'DISTRIBUTION')
    GROUP BY 1, 2) s
  ON s.fund_name = g.fund_name AND s.q = g.q
  WINDOW w AS (PARTITION BY g.fund_name ORDER BY g.q ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

FUND_NAV_BY_QUARTER_AND_REGION_SQL = _with(*_NAV_CTES, _daily_nav_cte(), DIM_FUNDS_CTE) + """SELECT n.nav_date AS quarter_end,
  d.region, count(*) AS funds, CAST(sum(n.nav) AS DECIMAL(28,2)) AS nav
FROM daily_nav n LEFT JOIN dim_funds d ON d.fund_name = n.fund_name AND d.fund_key <> '_UNKNOWN'
WHERE n.nav_date <= DATE '2026-06-30' AND n.nav_date = last_day(n.nav_date) AND month(n.nav_date) IN (3, 6, 9, 12)
GROUP BY 1, 2"""

# Query name -> reference SQL.


# Shares in whole cents: rounded down, then one more for the largest remainders.
ALLOCATE_FUND_NAV_EXACTLY_SQL = _with(*_COMPANY_CTES) + """, parts AS (
  SELECT v.fund_name, v.company_id, v.company_name, v.valuation_date AS nav_date, v.valuation_amount,
         CAST(n.nav AS DECIMAL(28,2)) AS fund_nav, CAST(n.nav * 100 AS HUGEINT) AS cents, CAST(v.valuation_amount * 100 AS HUGEINT) AS part,
         CAST(sum(v.valuation_amount) OVER (PARTITION BY v.fund_name, v.valuation_date) * 100 AS HUGEINT) AS total
  FROM company_vals v JOIN fund_nav n ON n.fund_name = v.fund_name AND n.nav_date = v.valuation_date
  WHERE v.valuation_amount IS NOT NULL AND n.nav IS NOT NULL),
cut AS (
  SELECT *, sign(total) * cents * part - (((sign(total) * cents * part) % abs(total) + abs(total)) % abs(total)) AS whole
  FROM parts WHERE total <> 0),
ranked AS (
  SELECT *, whole // abs(total) AS down, row_number() OVER (PARTITION BY fund_name, nav_date
    ORDER BY sign(total) * cents * part - whole DESC, company_id) AS place FROM cut)
SELECT fund_name, company_id, company_name, nav_date, valuation_amount, fund_nav,
  CAST(CAST(down + CASE WHEN place <= cents - sum(down) OVER (PARTITION BY fund_name, nav_date) THEN 1 ELSE 0 END AS DECIMAL(30,0)) * 0.01
       AS DECIMAL(38,2)) AS company_nav
FROM ranked"""

# Every pair of names is compared.
PROPOSE_COMPANY_NAMES_SQL = """WITH names AS (
  SELECT trim(regexp_replace(upper(company_name), '[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g')) AS company_name,
         count(*) AS rows FROM company_transactions WHERE company_name IS NOT NULL GROUP BY 1),
cut AS (
  SELECT *, list_distinct(list_transform(range(1, length(company_name) + 1), lambda k: substring('  ' || company_name, k, 3))) AS pieces
  FROM names WHERE company_name <> ''),
pairs AS (
  SELECT a.company_name, a.rows, b.company_name AS other, b.rows AS other_rows, len(list_intersect(a.pieces, b.pieces)) AS shared,
         len(a.pieces) + len(b.pieces) - len(list_intersect(a.pieces, b.pieces)) AS either FROM cut a, cut b)
SELECT company_name, rows, other AS proposed_name, shared / either AS similarity FROM pairs WHERE 10 * shared >= 7 * either
QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY other_rows DESC, other) = 1"""


def _season(table: str, extract: str) -> str:
    return f"""SELECT '{extract}' AS extract, q.week_start, q.rows, q.usual_low, q.usual_high,
  CASE WHEN q.rows > usual_high THEN 'spike' ELSE 'drop' END AS alarm
FROM (
  SELECT w.week_start, w.rows, list_sort(list(e.rows)) AS earlier, earlier[2] AS usual_low, earlier[7] AS usual_high
  FROM {extract}_weeks w JOIN {extract}_weeks e ON e.week = w.week AND e.quarter < w.quarter AND e.quarter >= w.quarter - INTERVAL 24 MONTH
  GROUP BY w.week_start, w.rows HAVING count(*) = 8) q
WHERE q.rows > usual_high + 1.5 * (usual_high - usual_low) OR q.rows < usual_low - 1.5 * (usual_high - usual_low)"""


def _weeks(table: str, extract: str) -> str:
    return f"""{extract}_days AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM {table}),
{extract}_weeks AS (
  SELECT quarter, week, CAST(quarter + INTERVAL 7 DAY * week AS DATE) AS week_start,
    (SELECT count(*) FROM {extract}_days WHERE day >= quarter + INTERVAL 7 DAY * week
       AND day < CASE WHEN week = 12 THEN quarter + INTERVAL 3 MONTH ELSE quarter + INTERVAL 7 DAY * (week + 1) END) AS rows
  FROM (SELECT unnest(generate_series((SELECT date_trunc('quarter', min(day)) FROM {extract}_days),
                                      (SELECT max(day) FROM {extract}_days), INTERVAL 3 MONTH)) AS quarter), range(13) AS r(week)
  WHERE (CASE WHEN week = 12 THEN quarter + INTERVAL 3 MONTH ELSE quarter + INTERVAL 7 DAY * (week + 1) END) > (SELECT min(day) FROM {extract}_days)
    AND (CASE WHEN week = 12 THEN quarter + INTERVAL 3 MONTH ELSE quarter + INTERVAL 7 DAY * (week + 1) END) <= (SELECT max(day) FROM {extract}_days))"""


_FEEDS = (("fund_transactions", "fund"), ("company_transactions", "company"))
FEED_ALARMS_BY_SEASON_SQL = _with(*(_weeks(*feed) for feed in _FEEDS)) + " UNION ALL ".join(_season(*feed) for feed in _FEEDS)


def _tested(table: str, column: str, test: str, fails: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test,
  CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS rows, count(*) FILTER (WHERE {fails}) AS failures
FROM {table} GROUP BY 4"""


DATA_TEST_HISTORY_SQL = " UNION ALL ".join(
    [_tested("fund_transactions", c, "not_null", f"{c} IS NULL") for c in ("fund_name", "fund_size", "transaction_date", "transaction_amount")]
    + [_tested("company_transactions", c, "not_null", f"{c} IS NULL") for c in ("company_name", "transaction_amount")]
    + [_tested("fund_transactions", "transaction_type", "accepted_values", "transaction_type NOT IN ('Commitment', 'Valuation', 'Call', 'Distribution')"),
       _tested("company_transactions", "transaction_type", "accepted_values", "transaction_type <> 'Valuation'")]
    + [_tested(t, "transaction_date", "parses", f"({_date('transaction_date')}) IS NULL") for t, _ in _FEEDS]
    + [_tested("fund_transactions", c, "parses", f"({_num(c, scale)}) IS NULL") for c, scale in (("fund_size", 2), ("transaction_index", 6))]
)

RESOLVE_EARLY_COMPANY_EVENTS_SQL = _with(STAGED_COMPANY) + """SELECT coalesce(md5(f.fund), '_UNKNOWN') AS fund_key, c.fund_name, c.company_id,
  c.transaction_date, c.transaction_amount, c.received_at, f.fund_arrived_at, coalesce(f.fund_arrived_at > c.received_at, false) AS waited
FROM staged_company c LEFT JOIN (
  SELECT upper(trim(fund_name, ' ')) AS fund, min(received_at) AS fund_arrived_at FROM fund_transactions
  WHERE trim(fund_name, ' ') <> '' GROUP BY 1) f ON f.fund = upper(c.fund_name)"""


def _changes(name: str, sql: str, keys: tuple[str, ...]) -> str:
    """Counts of rows that differ between the tables of all rows and those received before 2025."""
    before = sql
    for table in ("fund_transactions", "company_transactions"):
        before = before.replace(
            f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS {table}")
    matched = " AND ".join(f"o.r.{key} IS NOT DISTINCT FROM n.r.{key}" for key in keys)
    return f"""SELECT '{name}' AS table_name, count(o.r) AS old_rows, count(n.r) AS new_rows,
  count(*) FILTER (o.r IS NULL) AS added, count(*) FILTER (n.r IS NULL) AS removed,
  count(*) FILTER (o.r IS NOT NULL AND n.r IS NOT NULL AND o.r IS DISTINCT FROM n.r) AS changed,
  count(*) FILTER (o.r IS NOT DISTINCT FROM n.r) AS unchanged
FROM (SELECT t AS r FROM ({before}) t) o FULL JOIN (SELECT t AS r FROM ({sql}) t) n ON {matched}"""


_COMPANY_FACT_KEY = ("fund_name", "company_id", "nav_date")
COMPARE_WAREHOUSE_BUILDS_SQL = " UNION ALL ".join((
    _changes("dim_funds", DIM_FUNDS_SQL, ("fund_key",)),
    _changes("dim_company", DIM_COMPANY_SQL, ("company_key",)),
    _changes("fact_fund_nav_over_time", FUND_NAV_SQL, ("fund_name", "valuation_date_anchor", "nav")),
    _changes("fact_company_nav_over_time_m_one", COMPANY_NAV_BY_OWNERSHIP_SQL, _COMPANY_FACT_KEY),
    _changes("fact_company_nav_over_time_m_two", COMPANY_NAV_BY_ALLOCATION_SQL, _COMPANY_FACT_KEY),
    _changes("fact_company_nav_all", COMPANY_NAV_COMPARISON_SQL, _COMPANY_FACT_KEY),
))

ALL = {
    "stage_fund_events": STAGE_FUND_EVENTS_SQL,
    "stage_company_events": STAGE_COMPANY_EVENTS_SQL,
    "fund_valuations": FUND_VALUATIONS_SQL,
    "fund_valuations_by_amount": FUND_VALUATIONS_BY_AMOUNT_SQL,
    "company_valuations": COMPANY_VALUATIONS_SQL,
    "company_valuations_by_amount": COMPANY_VALUATIONS_BY_AMOUNT_SQL,
    "valuation_intervals": VALUATION_INTERVALS_SQL,
    "daily_net_flows": DAILY_NET_FLOWS_SQL,
    "daily_commitments": DAILY_COMMITMENTS_SQL,
    "fund_size_latest": FUND_SIZE_LATEST_SQL,
    "fund_cash_flow_summary": FUND_CASH_FLOW_SUMMARY_SQL,
    "fund_nav": FUND_NAV_SQL,
    "fund_nav_next_day_flows": FUND_NAV_NEXT_DAY_FLOWS_SQL,
    "fund_nav_daily": FUND_NAV_DAILY_SQL,
    "fund_nav_daily_next_day_flows": FUND_NAV_DAILY_NEXT_DAY_FLOWS_SQL,
    "fund_nav_on_transaction_dates": FUND_NAV_ON_TRANSACTION_DATES_SQL,
    "fund_nav_as_of": FUND_NAV_AS_OF_SQL,
    "fund_nav_quarter_end": FUND_NAV_QUARTER_END_SQL,
    "commitment_spine": COMMITMENT_SPINE_SQL,
    "fund_ownership": FUND_OWNERSHIP_SQL,
    "fund_ownership_as_of": FUND_OWNERSHIP_AS_OF_SQL,
    "ownership_out_of_range": OWNERSHIP_OUT_OF_RANGE_SQL,
    "dim_funds": DIM_FUNDS_SQL,
    "dim_company": DIM_COMPANY_SQL,
    "dim_date_with_holidays": DIM_DATE_WITH_HOLIDAYS_SQL,
    "business_day_calendar_numbering": BUSINESS_DAY_CALENDAR_NUMBERING_SQL,
    "company_nav_by_ownership": COMPANY_NAV_BY_OWNERSHIP_SQL,
    "company_nav_by_ownership_all_prior": COMPANY_NAV_BY_OWNERSHIP_ALL_PRIOR_SQL,
    "fund_scale_factors": FUND_SCALE_FACTORS_SQL,
    "company_nav_by_allocation": COMPANY_NAV_BY_ALLOCATION_SQL,
    "company_nav_comparison": COMPANY_NAV_COMPARISON_SQL,
    "company_nav_comparison_asof": COMPANY_NAV_COMPARISON_ASOF_SQL,
    "reconcile_allocation": RECONCILE_ALLOCATION_SQL,
    "current_company_holdings": CURRENT_COMPANY_HOLDINGS_SQL,
    "company_exposure": COMPANY_EXPOSURE_SQL,
    "portfolio_nav_by_sector": PORTFOLIO_NAV_BY_SECTOR_SQL,
    "portfolio_nav_by_country": PORTFOLIO_NAV_BY_COUNTRY_SQL,
    "fund_nav_by_region": FUND_NAV_BY_REGION_SQL,
    "dropped_company_valuations": DROPPED_COMPANY_VALUATIONS_SQL,
    "fact_grain_duplicates": FACT_GRAIN_DUPLICATES_SQL,
    "company_rows_without_fund": COMPANY_ROWS_WITHOUT_FUND_SQL,
    "missing_required_values": MISSING_REQUIRED_VALUES_SQL,
    "unparseable_values": UNPARSEABLE_VALUES_SQL,
    "invalid_transaction_types": INVALID_TRANSACTION_TYPES_SQL,
    "conflicting_company_names": CONFLICTING_COMPANY_NAMES_SQL,
    "valuation_conflicts": VALUATION_CONFLICTS_SQL,
    "fund_attribute_drift": FUND_ATTRIBUTE_DRIFT_SQL,
    "company_attribute_drift": COMPANY_ATTRIBUTE_DRIFT_SQL,
    "conform_countries": CONFORM_COUNTRIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "repeated_extract_rows": REPEATED_EXTRACT_ROWS_SQL,
    "feed_monitor": FEED_MONITOR_SQL,
    "quarantine_fund_events": QUARANTINE_FUND_EVENTS_SQL,
    "stream_arrival_counts": STREAM_ARRIVAL_COUNTS_SQL,
    "enrich_fund_event_stream": ENRICH_FUND_EVENT_STREAM_SQL,
    "enrich_company_valuation_stream": ENRICH_COMPANY_VALUATION_STREAM_SQL,
    "stream_company_valuations": COMPANY_VALUATIONS_SQL,
    "stream_fund_nav": FUND_NAV_SQL,
    "refresh_fund_nav_incremental": FUND_NAV_SQL,
    "fund_performance_multiples": FUND_PERFORMANCE_MULTIPLES_SQL,
    "fund_cash_flow_by_quarter": FUND_CASH_FLOW_BY_QUARTER_SQL,
    "fund_nav_by_quarter_and_region": FUND_NAV_BY_QUARTER_AND_REGION_SQL,
    "allocate_fund_nav_exactly": ALLOCATE_FUND_NAV_EXACTLY_SQL,
    "propose_company_names": PROPOSE_COMPANY_NAMES_SQL,
    "feed_alarms_by_season": FEED_ALARMS_BY_SEASON_SQL,
    "data_test_history": DATA_TEST_HISTORY_SQL,
    "resolve_early_company_events": RESOLVE_EARLY_COMPANY_EVENTS_SQL,
    "compare_warehouse_builds": COMPARE_WAREHOUSE_BUILDS_SQL,
}
