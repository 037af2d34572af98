"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each statement runs over the raw tables registered as views under their own
names (customers, accounts, transactions, fraud_flags, customer_snapshots,
feed_lines), with the reporting run's fixed clock: as of 2024-07-01, loaded at
midnight UTC, run ``run-0001``.  Timestamps are compared as UTC wall-clock
values.  The statements restate each job's rules directly in SQL (joins in the
order the rules name them, plain GROUP BYs, window functions), independently
of how the Spark jobs are planned.
"""

from __future__ import annotations

AS_OF = "DATE '2024-07-01'"
NOW = "TIMESTAMP '2024-07-01 00:00:00'"

# Shared CTEs; DuckDB skips the ones a statement does not use.
LAYERS = f"""
stg_t AS (
  SELECT transaction_id, account_id, transaction_date, amount, transaction_type, status, merchant_name, category,
         CAST({AS_OF} - transaction_date AS BIGINT) AS transaction_age_days, {NOW} AS loaded_at
  FROM transactions WHERE status <> 'failed'),
stg_a AS (
  SELECT account_id, customer_id, account_type, account_status, open_date, credit_limit, current_balance,
         CAST({AS_OF} - open_date AS BIGINT) AS account_age_days, {NOW} AS loaded_at
  FROM accounts),
stg_c AS (
  SELECT customer_id, customer_name, email, customer_type, risk_category, created_at, city, state, age_group,
         credit_score, customer_name AS full_name, {NOW} AS loaded_at
  FROM customers),
enriched AS (
  SELECT t.transaction_id, t.transaction_date, t.amount, t.transaction_type, t.status, t.category, t.merchant_name,
         t.transaction_age_days, a.account_id, a.account_type, a.account_status, a.current_balance,
         CAST({AS_OF} - a.open_date AS BIGINT) AS account_age_days, c.customer_id, c.customer_name, c.email,
         c.customer_type, c.risk_category, c.credit_score, c.city, c.state, c.age_group,
         CAST({AS_OF} - t.transaction_date AS BIGINT) AS days_since_transaction,
         a.account_id IS NULL AS is_orphaned_transaction, c.customer_id IS NULL AS is_missing_customer,
         COALESCE(t.amount > 1000, false) AS is_high_value,
         COALESCE(c.risk_category = 'high' OR c.credit_score < 650, false) AS risk_flag,
         CASE WHEN t.amount >= 1000 THEN 'large' WHEN t.amount >= 100 THEN 'medium' ELSE 'small' END
           AS transaction_size_band
  FROM stg_t t LEFT JOIN accounts a ON t.account_id = a.account_id
               LEFT JOIN customers c ON a.customer_id = c.customer_id),
fact AS (
  SELECT transaction_date, customer_id, customer_name, customer_type, account_id, account_type,
         COUNT(*) AS transaction_count, COUNT(DISTINCT account_id) AS unique_accounts,
         COUNT(DISTINCT category) AS unique_categories,
         CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount,
         CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
         MIN(amount) AS min_amount, MAX(amount) AS max_amount,
         CAST(SUM(CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_debits,
         CAST(SUM(CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_credits,
         CAST(SUM(CASE WHEN transaction_type = 'transfer' THEN amount ELSE 0 END) AS DECIMAL(20,2))
           AS total_transfers,
         CAST(SUM(CASE WHEN is_high_value THEN 1 ELSE 0 END) AS BIGINT) AS high_value_count,
         CAST(SUM(CASE WHEN risk_flag THEN 1 ELSE 0 END) AS BIGINT) AS risk_flagged_count,
         CAST(SUM(CASE WHEN transaction_type = 'debit' THEN amount * 0.01
                       WHEN transaction_type = 'transfer' THEN
                         CASE WHEN amount < 1000 THEN 2.50 ELSE amount * 0.005 END
                       ELSE 0 END) AS DECIMAL(25,5)) AS total_fees,
         {NOW} AS created_at, {NOW} AS updated_at, 'run-0001' AS run_id
  FROM enriched WHERE status = 'completed'
  GROUP BY transaction_date, customer_id, customer_name, customer_type, account_id, account_type),
balances AS (
  SELECT account_id, account_type, customer_id, customer_name, COUNT(*) AS transaction_count,
         COUNT(DISTINCT transaction_date) AS active_days, COUNT(DISTINCT category) AS unique_categories,
         CAST(SUM(CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_credits,
         CAST(SUM(CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_debits,
         CAST(SUM(CASE WHEN transaction_type = 'transfer' THEN amount ELSE 0 END) AS DECIMAL(20,2))
           AS total_transfers,
         CAST(SUM(CASE WHEN transaction_type = 'credit' THEN amount
                       WHEN transaction_type = 'debit' THEN -amount ELSE 0 END) AS DECIMAL(20,2))
           AS net_balance_change,
         MIN(transaction_date) AS first_transaction_date, MAX(transaction_date) AS last_transaction_date,
         CAST(SUM(CASE WHEN risk_flag THEN 1 ELSE 0 END) AS BIGINT) AS risk_flagged_count,
         CAST(SUM(CASE WHEN is_high_value THEN 1 ELSE 0 END) AS BIGINT) AS high_value_count
  FROM enriched WHERE status = 'completed'
  GROUP BY account_id, account_type, customer_id, customer_name),
dim_accounts AS (
  SELECT a.account_id, a.account_type, a.customer_id, a.open_date, b.first_transaction_date,
         b.last_transaction_date, COALESCE(b.transaction_count, 0) AS transaction_count,
         CAST(COALESCE(b.total_credits, 0) AS DECIMAL(20,2)) AS total_credits,
         CAST(COALESCE(b.total_debits, 0) AS DECIMAL(20,2)) AS total_debits,
         CAST(COALESCE(b.net_balance_change, 0) AS DECIMAL(20,2)) AS net_balance_change,
         CASE WHEN b.account_id IS NULL THEN 'inactive' WHEN b.net_balance_change >= 0 THEN 'healthy'
              ELSE 'declining' END AS account_health
  FROM accounts a LEFT JOIN balances b ON a.account_id = b.account_id),
metrics AS (
  SELECT customer_id, COUNT(*) AS total_transactions, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_lifetime_value,
         CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_transaction_amount,
         MIN(transaction_date) AS first_transaction_date, MAX(transaction_date) AS last_transaction_date,
         CAST({AS_OF} - MAX(transaction_date) AS BIGINT) AS days_since_last_transaction,
         COUNT(DISTINCT account_id) AS account_count, COUNT(DISTINCT category) AS category_count
  FROM enriched WHERE status = 'completed' GROUP BY customer_id),
dim_customers AS (
  SELECT c.customer_id, c.customer_name, c.email, c.customer_type, c.risk_category, c.credit_score, c.city,
         c.state, c.age_group, c.created_at AS customer_since, m.first_transaction_date, m.last_transaction_date,
         m.days_since_last_transaction, COALESCE(m.total_transactions, 0) AS total_transactions,
         CAST(COALESCE(m.total_lifetime_value, 0) AS DECIMAL(20,2)) AS total_lifetime_value,
         COALESCE(m.avg_transaction_amount, 0.0) AS avg_transaction_amount,
         COALESCE(m.account_count, 0) AS account_count, COALESCE(m.category_count, 0) AS category_count,
         CASE WHEN COALESCE(m.total_lifetime_value, 0) >= 10000 THEN 'platinum'
              WHEN COALESCE(m.total_lifetime_value, 0) >= 5000 THEN 'gold'
              WHEN COALESCE(m.total_lifetime_value, 0) >= 1000 THEN 'silver' ELSE 'bronze' END AS customer_segment
  FROM customers c LEFT JOIN metrics m ON c.customer_id = m.customer_id)
"""


def _with(select: str) -> str:
    return f"WITH {LAYERS}\n{select}"


STAGE_TRANSACTIONS_SQL = _with("SELECT * FROM stg_t")
STAGE_ACCOUNTS_SQL = _with("SELECT * FROM stg_a")
STAGE_CUSTOMERS_SQL = _with("SELECT * FROM stg_c")
CUSTOMER_TENURE_SQL = f"""
SELECT customer_id, created_at, CAST({AS_OF} - created_at AS BIGINT) AS customer_age_days FROM customers"""
ENRICH_TRANSACTIONS_SQL = _with("SELECT * FROM enriched")
MATCHED_TRANSACTIONS_SQL = _with(f"""
SELECT t.transaction_id, t.transaction_date, t.amount, t.transaction_type, t.status, t.category, t.merchant_name,
       t.transaction_age_days, a.account_id, a.account_type, a.account_status, a.current_balance,
       CAST({AS_OF} - a.open_date AS BIGINT) AS account_age_days, c.customer_id, c.customer_name, c.email,
       c.customer_type, c.risk_category, c.credit_score, c.city, c.state, c.age_group,
       CAST({AS_OF} - t.transaction_date AS BIGINT) AS days_since_transaction,
       false AS is_orphaned_transaction, false AS is_missing_customer,
       COALESCE(t.amount > 1000, false) AS is_high_value,
       COALESCE(c.risk_category = 'high' OR c.credit_score < 650, false) AS risk_flag,
       CASE WHEN t.amount >= 1000 THEN 'large' WHEN t.amount >= 100 THEN 'medium' ELSE 'small' END
         AS transaction_size_band
FROM stg_t t JOIN accounts a ON t.account_id = a.account_id JOIN customers c ON a.customer_id = c.customer_id""")
BUILD_FACT_DAILY_TRANSACTIONS_SQL = _with("SELECT * FROM fact")
ACCOUNT_BALANCES_SQL = _with("SELECT * FROM balances")
BUILD_DIM_ACCOUNTS_SQL = _with("SELECT * FROM dim_accounts")
CUSTOMER_METRICS_SQL = _with("SELECT * FROM metrics")
BUILD_DIM_CUSTOMERS_SQL = _with("SELECT * FROM dim_customers")
CUSTOMER_VALUE_TIER_SQL = _with("""
SELECT customer_id, total_lifetime_value,
       CASE WHEN total_lifetime_value >= 10000 THEN 'high_value' WHEN total_lifetime_value >= 5000 THEN 'medium_value'
            ELSE 'low_value' END AS value_tier
FROM dim_customers""")
CUSTOMER_DAILY_SUMMARY_SQL = _with("""
SELECT transaction_date, customer_id, customer_name, customer_type, COUNT(*) AS transaction_count,
       COUNT(DISTINCT account_id) AS unique_accounts, COUNT(DISTINCT category) AS unique_categories,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       CAST(SUM(CASE WHEN transaction_type = 'debit' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_debits,
       CAST(SUM(CASE WHEN transaction_type = 'credit' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_credits,
       CAST(SUM(CASE WHEN transaction_type = 'transfer' THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_transfers,
       CAST(SUM(CASE WHEN is_high_value THEN 1 ELSE 0 END) AS BIGINT) AS high_value_transaction_count,
       CAST(SUM(CASE WHEN transaction_type = 'debit' THEN amount * 0.01
                     WHEN transaction_type = 'transfer' THEN
                       CASE WHEN amount < 1000 THEN 2.50 ELSE amount * 0.005 END
                     ELSE 0 END) AS DECIMAL(25,5)) AS total_fees
FROM enriched WHERE status = 'completed'
GROUP BY transaction_date, customer_id, customer_name, customer_type""")
_CATEGORY_TOTALS = """
SELECT customer_id, category, CAST(SUM(amount) AS DECIMAL(20,2)) AS category_total, COUNT(*) AS category_count
FROM enriched WHERE transaction_type = 'debit' GROUP BY customer_id, category"""
CUSTOMER_CATEGORY_TOTALS_SQL = _with(_CATEGORY_TOTALS)
TOP_SPENDING_CATEGORY_SQL = _with(f"""
SELECT customer_id, category, category_total, category_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                               ORDER BY category_total DESC NULLS LAST, category ASC NULLS LAST) AS rn
  FROM ({_CATEGORY_TOTALS}) totals) ranked
WHERE rn = 1""")
RUNNING_ACCOUNT_NET_CHANGE_SQL = _with("""
SELECT account_id, transaction_date, daily_net_change,
       CAST(SUM(daily_net_change) OVER (PARTITION BY account_id ORDER BY transaction_date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2))
         AS running_net_change
FROM (SELECT account_id, transaction_date,
             CAST(SUM(CASE WHEN transaction_type = 'credit' THEN amount
                           WHEN transaction_type = 'debit' THEN -amount ELSE 0 END) AS DECIMAL(20,2))
               AS daily_net_change
      FROM enriched WHERE status = 'completed' AND account_id IS NOT NULL
      GROUP BY account_id, transaction_date) daily""")
# Marts of the loads before April, seen again after a failed publication, then those of all loads.
_RELEASE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, CAST(COALESCE(SUM({count}), 0) AS BIGINT) AS transaction_total FROM {cte}"
    for name, count, cte in (("fct_daily_transactions", "transaction_count", "fact"), ("dim_customers", "total_transactions", "dim_customers"),
                             ("dim_accounts", "transaction_count", "dim_accounts")))
_EARLY = "transactions AS (SELECT * FROM main.transactions WHERE ingested_at < TIMESTAMPTZ '2024-04-01 00:00:00+00')"
RELEASE_MARTS_SQL = f"""
SELECT p.publication, e.* FROM (VALUES (1), (2)) p(publication), (WITH {_EARLY}, {LAYERS} {_RELEASE}) e
UNION ALL
SELECT 3, a.* FROM (WITH {LAYERS} {_RELEASE}) a"""
WAREHOUSE_BUILD_SQL = _with("""
SELECT 'fct_daily_transactions' AS table_name, COUNT(*) AS row_count FROM fact
UNION ALL SELECT 'dim_customers', COUNT(*) FROM dim_customers
UNION ALL SELECT 'dim_accounts', COUNT(*) FROM dim_accounts""")

# Reports -------------------------------------------------------------------------
SEGMENT_COUNTS_SQL = _with("SELECT customer_segment, COUNT(*) AS customer_count FROM dim_customers GROUP BY 1")
SEGMENT_PROFILE_SQL = _with("""
SELECT customer_segment, COUNT(*) AS customer_count,
       CAST(SUM(total_lifetime_value) AS DOUBLE) / NULLIF(COUNT(total_lifetime_value), 0) AS avg_lifetime_value,
       CAST(AVG(credit_score) AS DOUBLE) AS avg_credit_score
FROM dim_customers GROUP BY 1 ORDER BY avg_lifetime_value DESC""")
DAILY_VOLUME_SQL = _with("""
SELECT transaction_date, CAST(SUM(transaction_count) AS BIGINT) AS transaction_count,
       CAST(SUM(total_amount) AS DECIMAL(30,2)) AS total_amount
FROM fact GROUP BY 1 ORDER BY 1""")
DAILY_FEE_RATE_SQL = _with("""
SELECT transaction_date, gross_volume, total_fees,
       CAST(total_fees AS DOUBLE) / NULLIF(CAST(gross_volume AS DOUBLE), 0) * 100 AS fee_percentage
FROM (SELECT transaction_date, CAST(SUM(total_amount) AS DECIMAL(30,2)) AS gross_volume,
             CAST(SUM(total_fees) AS DECIMAL(35,5)) AS total_fees
      FROM fact GROUP BY 1) d ORDER BY 1""")
FACT_TOTALS_SQL = _with(
    "SELECT COUNT(*) AS fact_rows, CAST(SUM(transaction_count) AS BIGINT) AS total_transactions FROM fact")
CUSTOMER_CASH_FLOW_SQL = _with("""
SELECT c.customer_id, c.customer_name, COUNT(DISTINCT a.account_id) AS account_count, COUNT(*) AS transaction_count,
       CAST(SUM(CASE WHEN t.transaction_type = 'credit' THEN t.amount ELSE 0 END) AS DECIMAL(20,2)) AS total_credits,
       CAST(SUM(CASE WHEN t.transaction_type = 'debit' THEN t.amount ELSE 0 END) AS DECIMAL(20,2)) AS total_debits
FROM stg_c c JOIN stg_a a ON c.customer_id = a.customer_id JOIN stg_t t ON a.account_id = t.account_id
WHERE t.status = 'completed'
GROUP BY c.customer_id, c.customer_name""")
CUSTOMER_PORTFOLIO_SQL = """
SELECT c.customer_id, c.customer_name, COUNT(a.account_id) AS account_count,
       STRING_AGG(a.account_type, ', ' ORDER BY a.account_type) AS account_types
FROM customers c LEFT JOIN accounts a ON c.customer_id = a.customer_id
GROUP BY c.customer_id, c.customer_name ORDER BY account_count DESC"""
ACCOUNT_VOLUME_SQL = """
SELECT a.account_id, a.account_type, c.customer_name, COUNT(t.transaction_id) AS transaction_count,
       CAST(SUM(t.amount) AS DECIMAL(20,2)) AS total_volume
FROM accounts a JOIN customers c ON a.customer_id = c.customer_id
     LEFT JOIN transactions t ON t.account_id = a.account_id
GROUP BY a.account_id, a.account_type, c.customer_name ORDER BY transaction_count DESC"""
CUSTOMER_TOTALS_SQL = _with("""
SELECT a.customer_id, COUNT(*) AS transaction_count, CAST(SUM(t.amount) AS DECIMAL(20,2)) AS total_amount
FROM stg_t t LEFT JOIN stg_a a ON t.account_id = a.account_id
GROUP BY a.customer_id ORDER BY total_amount DESC NULLS LAST""")
CATEGORY_PROFILE_SQL = _with("""
SELECT category, COUNT(*) AS transaction_count, CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount
FROM stg_t GROUP BY category ORDER BY transaction_count DESC""")
ACCOUNT_TYPE_PROFILE_SQL = _with("""
SELECT account_type, COUNT(*) AS account_count,
       CAST(SUM(current_balance) AS DOUBLE) / NULLIF(COUNT(current_balance), 0) AS avg_balance
FROM stg_a GROUP BY account_type""")
CUSTOMER_RISK_PROFILE_SQL = _with("""
SELECT customer_type, risk_category, COUNT(*) AS customer_count, CAST(AVG(credit_score) AS DOUBLE) AS avg_credit_score
FROM stg_c GROUP BY customer_type, risk_category""")
COLUMN_VALUE_COUNTS_SQL = """
SELECT 'transactions' AS table_name, 'transaction_type' AS column_name, transaction_type AS value, COUNT(*) AS n
FROM transactions GROUP BY transaction_type
UNION ALL SELECT 'transactions', 'status', status, COUNT(*) FROM transactions GROUP BY status
UNION ALL SELECT 'accounts', 'account_type', account_type, COUNT(*) FROM accounts GROUP BY account_type
UNION ALL SELECT 'customers', 'risk_category', risk_category, COUNT(*) FROM customers GROUP BY risk_category"""
CUSTOMER_ACCOUNT_TYPE_TOTALS_SQL = _with("""
SELECT customer_name, account_type, COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM enriched GROUP BY customer_name, account_type ORDER BY total_amount DESC NULLS LAST""")
SIZE_BAND_PROFILE_SQL = _with("""
SELECT transaction_size_band, COUNT(*) AS transaction_count,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount
FROM enriched GROUP BY transaction_size_band""")
RISK_FLAGGED_CUSTOMERS_SQL = _with("""
SELECT customer_name, credit_score, risk_category, COUNT(*) AS flagged_transactions
FROM enriched WHERE risk_flag GROUP BY customer_name, credit_score, risk_category""")
SIZE_BAND_BY_ACCOUNT_TYPE_SQL = _with("""
SELECT account_type, transaction_size_band, COUNT(*) AS transaction_count,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM enriched GROUP BY account_type, transaction_size_band
ORDER BY account_type ASC NULLS LAST, total_amount DESC NULLS LAST""")
CUSTOMER_TYPE_PROFILE_SQL = _with("""
SELECT customer_type, CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount, COUNT(*) AS transaction_count
FROM enriched GROUP BY customer_type""")
JOIN_COVERAGE_SQL = _with("""
SELECT COUNT(*) AS total_transactions, COUNT(a.account_id) AS matched_accounts,
       COUNT(*) - COUNT(a.account_id) AS unmatched
FROM stg_t t LEFT JOIN stg_a a ON t.account_id = a.account_id""")
CUSTOMER_COVERAGE_SQL = _with("""
SELECT COUNT(*) AS total_rows, COUNT(customer_name) AS with_customer, COUNT(*) - COUNT(customer_name) AS without_customer
FROM enriched""")
ACCOUNTS_WITHOUT_TRANSACTIONS_SQL = """
SELECT a.account_id, a.account_type, c.customer_name
FROM accounts a JOIN customers c ON a.customer_id = c.customer_id
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.account_id = a.account_id)"""
ACTIVE_ACCOUNTS_SQL = _with(f"""
SELECT account_id, customer_id, account_type, open_date, current_balance FROM stg_a a
WHERE account_status = 'active' AND current_balance >= 0 AND open_date <= {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM fraud_flags f WHERE f.account_id = a.account_id)""")
CUSTOMER_STATEMENT_SQL = """
SELECT c.customer_name, a.account_type, t.transaction_date, t.amount, t.category
FROM customers c JOIN accounts a ON c.customer_id = a.customer_id JOIN transactions t ON t.account_id = a.account_id
WHERE c.customer_id = 'CUST0000000042' ORDER BY t.transaction_date DESC"""
FRAUD_EXPOSURE_BY_SEGMENT_SQL = _with("""
, owned AS (SELECT DISTINCT account_id, customer_id FROM dim_accounts WHERE account_id IS NOT NULL),
placed AS (SELECT DISTINCT o.account_id, s.customer_segment
           FROM owned o LEFT JOIN (SELECT DISTINCT customer_id, customer_segment FROM dim_customers) s
                ON o.customer_id = s.customer_id)
SELECT customer_segment, COUNT(DISTINCT account_id) AS accounts,
       COUNT(DISTINCT CASE WHEN account_id IN (SELECT account_id FROM fraud_flags) THEN account_id END)
         AS flagged_accounts,
       CAST(COUNT(DISTINCT CASE WHEN account_id IN (SELECT account_id FROM fraud_flags) THEN account_id END)
            AS DOUBLE) / COUNT(DISTINCT account_id) AS flagged_share
FROM placed GROUP BY customer_segment""").replace("\n\n, owned", ", owned")
TABLE_ROW_COUNTS_SQL = _with("""
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'transactions', COUNT(*) FROM transactions
UNION ALL SELECT 'stg_customers', COUNT(*) FROM stg_c
UNION ALL SELECT 'stg_accounts', COUNT(*) FROM stg_a
UNION ALL SELECT 'stg_transactions', COUNT(*) FROM stg_t
UNION ALL SELECT 'fct_daily_transactions', COUNT(*) FROM fact
UNION ALL SELECT 'dim_customers', COUNT(*) FROM dim_customers
UNION ALL SELECT 'dim_accounts', COUNT(*) FROM dim_accounts""")
PREVIEW_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, status, merchant_name, category,
       timezone('UTC', ingested_at) AS ingested_at
FROM transactions ORDER BY transaction_id, ingested_at LIMIT 10"""
SOURCE_FRESHNESS_SQL = """
WITH times(checked_at) AS (VALUES (TIMESTAMP '2024-07-01 12:00:00'), (TIMESTAMP '2024-07-02 00:00:00'),
                                  (TIMESTAMP '2024-07-02 12:00:00')),
loads AS (SELECT timezone('UTC', ingested_at) AS ts FROM transactions),
newest AS (SELECT t.checked_at, MAX(l.ts) AS newest_ingested_at
           FROM times t LEFT JOIN loads l ON l.ts <= t.checked_at GROUP BY t.checked_at)
SELECT checked_at, newest_ingested_at,
       CAST(epoch_us(checked_at) - epoch_us(newest_ingested_at) AS DOUBLE) / 3600000000.0 AS age_hours,
       CASE WHEN newest_ingested_at IS NULL THEN 'error'
            WHEN CAST(epoch_us(checked_at) - epoch_us(newest_ingested_at) AS DOUBLE) / 3600000000.0 <= 12 THEN 'pass'
            WHEN CAST(epoch_us(checked_at) - epoch_us(newest_ingested_at) AS DOUBLE) / 3600000000.0 <= 24 THEN 'warn'
            ELSE 'error' END AS status
FROM newest"""

# Checks ----------------------------------------------------------------------------
# Relations the checks read: raw tables, staging CTEs and the mart CTEs.
_REL = {"transactions": "transactions", "accounts": "accounts", "customers": "customers",
        "stg_transactions": "stg_t", "stg_accounts": "stg_a", "stg_customers": "stg_c",
        "fct_daily_transactions": "fact", "dim_customers": "dim_customers"}

UNIQUE_COLUMNS = [("transactions", "transaction_id"), ("accounts", "account_id"), ("customers", "customer_id"),
                  ("customers", "email"), ("stg_transactions", "transaction_id"), ("stg_accounts", "account_id"),
                  ("stg_customers", "customer_id"), ("stg_customers", "email"), ("dim_customers", "customer_id")]
NOT_NULL_COLUMNS = [
    ("transactions", "transaction_id"), ("transactions", "account_id"), ("transactions", "transaction_date"),
    ("transactions", "amount"), ("accounts", "account_id"), ("accounts", "customer_id"),
    ("customers", "customer_id"), ("customers", "email"), ("stg_transactions", "transaction_id"),
    ("stg_transactions", "account_id"), ("stg_transactions", "amount"), ("stg_accounts", "account_id"),
    ("stg_accounts", "customer_id"), ("stg_accounts", "account_type"), ("stg_accounts", "account_status"),
    ("stg_accounts", "current_balance"), ("stg_customers", "customer_id"), ("stg_customers", "email"),
    ("stg_customers", "credit_score"), ("fct_daily_transactions", "transaction_date"),
    ("fct_daily_transactions", "total_amount"), ("fct_daily_transactions", "transaction_count"),
    ("dim_customers", "customer_id"), ("dim_customers", "email"), ("dim_customers", "credit_score"),
    ("dim_customers", "total_lifetime_value")]
ACCEPTED_VALUES = [
    ("accounts", "account_type", "'checking', 'savings', 'credit_card'"),
    ("stg_accounts", "account_type", "'checking', 'savings', 'credit_card'"),
    ("stg_transactions", "transaction_type", "'debit', 'credit', 'transfer'"),
    ("stg_transactions", "status", "'completed', 'pending'"),
    ("stg_accounts", "account_status", "'active', 'closed', 'suspended'"),
    ("stg_customers", "customer_type", "'individual', 'business'"),
    ("stg_customers", "risk_category", "'low', 'medium', 'high'"),
    ("dim_customers", "customer_segment", "'platinum', 'gold', 'silver', 'bronze'")]
ID_FORMATS = [("stg_transactions", "transaction_id", "TXN", 12), ("stg_accounts", "account_id", "ACC", 10),
              ("stg_customers", "customer_id", "CUST", 10)]
RANGES = [("fct_daily_transactions", "transaction_date", f"DATE '2020-01-01'", AS_OF),
          ("fct_daily_transactions", "total_amount", "0", "1000000"),
          ("fct_daily_transactions", "transaction_count", "1", "10000"),
          ("dim_customers", "credit_score", "300", "850"),
          ("dim_customers", "total_lifetime_value", "0", "10000000")]


def _count_where(table: str, column: str, condition: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(COUNT(*) FILTER (WHERE {condition}) AS BIGINT) AS failures FROM {_REL[table]}")


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST((SELECT COUNT(*) FROM "
            f"(SELECT {column} FROM {_REL[table]} WHERE {column} IS NOT NULL GROUP BY {column} "
            f"HAVING COUNT(*) > 1) d) AS BIGINT) AS failures")


_UNIQUE_PARTS = [_unique(t, c) for t, c in UNIQUE_COLUMNS]
_NOT_NULL_PARTS = [_count_where(t, c, f"{c} IS NULL") for t, c in NOT_NULL_COLUMNS]
_ACCEPTED_PARTS = [_count_where(t, c, f"{c} IS NOT NULL AND {c} NOT IN ({v})") for t, c, v in ACCEPTED_VALUES]
_RELATIONSHIP_PARTS = [
    "SELECT 'stg_transactions' AS table_name, 'account_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS failures "
    "FROM stg_t t WHERE t.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_a a WHERE a.account_id = t.account_id)",
    "SELECT 'stg_accounts' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS failures "
    "FROM stg_a a WHERE a.customer_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM stg_c c WHERE c.customer_id = a.customer_id)"]
_POSITIVE_PARTS = [_count_where("transactions", "amount", "amount <= 0"),
                   _count_where("stg_transactions", "amount", "amount <= 0")]
_ID_FORMAT_PARTS = [_count_where(t, c, f"{c} IS NOT NULL AND (NOT starts_with({c}, '{p}') OR length({c}) <> {len(p) + w})")
                    for t, c, p, w in ID_FORMATS]
_RANGE_PARTS = [_count_where(t, c, f"{c} NOT BETWEEN {lo} AND {hi}") for t, c, lo, hi in RANGES]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


CHECK_UNIQUE_KEYS_SQL = _with(_union(_UNIQUE_PARTS))
CHECK_NOT_NULL_SQL = _with(_union(_NOT_NULL_PARTS))
CHECK_ACCEPTED_VALUES_SQL = _with(_union(_ACCEPTED_PARTS))
CHECK_RELATIONSHIPS_SQL = _with(_union(_RELATIONSHIP_PARTS))
CHECK_POSITIVE_AMOUNTS_SQL = _with(_union(_POSITIVE_PARTS))
CHECK_ID_FORMAT_SQL = _with(_union(_ID_FORMAT_PARTS))
CHECK_FACT_RANGES_SQL = _with(_union(_RANGE_PARTS))

_EMAIL_ROWS = ("SELECT customer_id, email FROM dim_customers WHERE email IS NOT NULL AND NOT "
               "regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')")
_ROW_CHECKS = {
    "check_credit_score_range": "SELECT customer_id, credit_score FROM stg_c WHERE credit_score < 300 OR credit_score > 850",
    "check_no_negative_amounts": "SELECT transaction_id, amount FROM stg_t WHERE amount < 0",
    "check_no_future_dates": f"SELECT transaction_id, transaction_date, {AS_OF} AS today FROM stg_t "
                             f"WHERE transaction_date > {AS_OF}",
    "check_orphaned_accounts": "SELECT account_id, customer_id FROM stg_a a "
                               "WHERE NOT EXISTS (SELECT 1 FROM stg_c c WHERE c.customer_id = a.customer_id)",
    "check_orphaned_transactions": "SELECT transaction_id FROM enriched WHERE is_orphaned_transaction",
    "check_missing_customers": "SELECT transaction_id FROM enriched WHERE is_missing_customer",
}
_CHAIN_ROWS = ("SELECT t.transaction_id, t.account_id FROM stg_t t LEFT JOIN stg_a a ON t.account_id = a.account_id "
               "LEFT JOIN stg_c c ON a.customer_id = c.customer_id WHERE c.customer_id IS NULL")

CHECK_EMAIL_FORMAT_SQL = _with(_EMAIL_ROWS)
CHECK_CREDIT_SCORE_RANGE_SQL = _with(_ROW_CHECKS["check_credit_score_range"])
CHECK_NO_NEGATIVE_AMOUNTS_SQL = _with(_ROW_CHECKS["check_no_negative_amounts"])
CHECK_NO_FUTURE_DATES_SQL = _with(_ROW_CHECKS["check_no_future_dates"])
CHECK_ORPHANED_ACCOUNTS_SQL = _with(_ROW_CHECKS["check_orphaned_accounts"])
CHECK_ORPHANED_TRANSACTIONS_SQL = _with(_ROW_CHECKS["check_orphaned_transactions"])
CHECK_MISSING_CUSTOMERS_SQL = _with(_ROW_CHECKS["check_missing_customers"])
CHECK_CUSTOMER_CHAIN_SQL = _with(_CHAIN_ROWS)
_MEAN = ("SELECT AVG(avg_amount) AS mean_value, CASE WHEN AVG(avg_amount) BETWEEN 10 AND 10000 THEN 'pass' "
         "ELSE 'fail' END AS status FROM fact")
_FACT_ROWS = ("SELECT COUNT(*) AS row_count, CASE WHEN COUNT(*) BETWEEN 1 AND 100000 THEN 'pass' ELSE 'fail' END "
              "AS status FROM fact")
_CUSTOMER_ROWS = ("SELECT COUNT(*) AS row_count, CAST(10 AS BIGINT) AS expected, CASE WHEN COUNT(*) = 10 "
                  "THEN 'pass' ELSE 'fail' END AS status FROM dim_customers")
CHECK_FACT_MEAN_AMOUNT_SQL = _with(_MEAN)
CHECK_FACT_ROW_COUNT_SQL = _with(_FACT_ROWS)
CHECK_CUSTOMER_COUNT_SQL = _with(_CUSTOMER_ROWS)
CHECK_AMOUNT_STATISTICS_SQL = _with("""
SELECT 'median' AS statistic, CAST(MEDIAN(amount) AS DOUBLE) AS value, CAST(10 AS DOUBLE) AS lower_bound,
       CAST(1000 AS DOUBLE) AS upper_bound,
       CASE WHEN MEDIAN(amount) BETWEEN 10 AND 1000 THEN 'pass' ELSE 'fail' END AS status
FROM stg_t WHERE amount IS NOT NULL
UNION ALL
SELECT 'stddev_samp', STDDEV_SAMP(CAST(amount AS DOUBLE)), CAST(0 AS DOUBLE), CAST(10000 AS DOUBLE),
       CASE WHEN STDDEV_SAMP(CAST(amount AS DOUBLE)) BETWEEN 0 AND 10000 THEN 'pass' ELSE 'fail' END
FROM stg_t WHERE amount IS NOT NULL""")

_COLUMN_CHECKS = {"check_unique_keys": _UNIQUE_PARTS, "check_not_null": _NOT_NULL_PARTS,
                  "check_accepted_values": _ACCEPTED_PARTS, "check_relationships": _RELATIONSHIP_PARTS,
                  "check_positive_amounts": _POSITIVE_PARTS, "check_id_format": _ID_FORMAT_PARTS,
                  "check_fact_ranges": _RANGE_PARTS}
_REPORT_PARTS = (
    [f"SELECT '{name}' AS check_name, table_name, column_name, failures FROM ({p})"
     for name, parts in _COLUMN_CHECKS.items() for p in parts]
    + [f"SELECT '{name}', '{name}', CAST(NULL AS VARCHAR), CAST(COUNT(*) AS BIGINT) FROM ({rows})"
       for name, rows in _ROW_CHECKS.items()]
    + [f"SELECT 'check_fact_mean_amount', 'check_fact_mean_amount', CAST(NULL AS VARCHAR), "
       f"CAST(CASE WHEN status = 'fail' THEN 1 ELSE 0 END AS BIGINT) FROM ({_MEAN})",
       f"SELECT 'check_email_format', 'check_email_format', CAST(NULL AS VARCHAR), CAST(COUNT(*) AS BIGINT) FROM ({_EMAIL_ROWS})",
       f"SELECT 'check_fact_row_count', 'check_fact_row_count', CAST(NULL AS VARCHAR), "
       f"CAST(CASE WHEN status = 'fail' THEN 1 ELSE 0 END AS BIGINT) FROM ({_FACT_ROWS})",
       f"SELECT 'check_customer_count', 'check_customer_count', CAST(NULL AS VARCHAR), "
       f"CAST(CASE WHEN status = 'fail' THEN 1 ELSE 0 END AS BIGINT) FROM ({_CUSTOMER_ROWS})"])
QUALITY_REPORT_SQL = _with(
    ", report AS (" + _union(_REPORT_PARTS) + ")\n"
    "SELECT check_name, table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status "
    "FROM report").replace("\n\n, report", ", report")
_GATE = [f"SELECT failures FROM ({p})" for parts in _COLUMN_CHECKS.values() for p in parts
         if p.split("'")[1] not in ("fct_daily_transactions", "dim_customers")]
_GATE += [f"SELECT CAST(COUNT(*) AS BIGINT) FROM ({rows})" for rows in _ROW_CHECKS.values()]
PUBLISH_MARTS_IF_VALID_SQL = _with(
    ", gate AS (SELECT CAST(COUNT(*) FILTER (WHERE failures > 0) AS BIGINT) AS blocking FROM ("
    + _union(_GATE) + "))\n"
    "SELECT m.table_name, g.blocking = 0 AS published, g.blocking AS blocking_checks FROM gate g, "
    "(VALUES ('fct_daily_transactions'), ('dim_customers'), ('dim_accounts')) m(table_name)"
).replace("\n\n, gate", ", gate")
STORE_CHECK_FAILURES_SQL = _with(_union(
    [f"SELECT 'check_email_format' AS check_name, CAST(COUNT(*) AS BIGINT) AS stored_rows FROM ({_EMAIL_ROWS})"]
    + [f"SELECT '{name}', CAST(COUNT(*) AS BIGINT) FROM ({rows})" for name, rows in _ROW_CHECKS.items()]
    + [f"SELECT 'check_customer_chain', CAST(COUNT(*) AS BIGINT) FROM ({_CHAIN_ROWS})"]))

SNAPSHOT_CUSTOMER_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT customer_id, snapshot_date, risk_category, credit_score FROM customer_snapshots),
l AS (SELECT *, LAG(risk_category) OVER w AS prev_risk, LAG(credit_score) OVER w AS prev_score,
             ROW_NUMBER() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)),
o AS (SELECT customer_id, risk_category, credit_score, snapshot_date AS valid_from FROM l
      WHERE rn = 1 OR risk_category IS DISTINCT FROM prev_risk OR credit_score IS DISTINCT FROM prev_score)
SELECT customer_id, risk_category, credit_score, valid_from,
       LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM o"""
CUSTOMER_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE links AS (
  SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address
  FROM customers WHERE email IS NOT NULL),
usable AS (SELECT * FROM links WHERE address <> ''),
pairs AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM usable a JOIN usable b ON a.address = b.address),
reach(src, dst) AS (SELECT src, dst FROM pairs UNION SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
nodes AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
clusters AS (SELECT n.customer_id, LEAST(n.customer_id, COALESCE(MIN(r.dst), n.customer_id)) AS cluster_id
             FROM nodes n LEFT JOIN reach r ON r.src = n.customer_id GROUP BY n.customer_id)
SELECT customer_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters"""
MERCHANT_HEAVY_HITTERS_SQL = """
WITH d AS (SELECT merchant_name FROM transactions
           WHERE status = 'completed' AND transaction_type = 'debit' AND merchant_name IS NOT NULL)
SELECT merchant_name, COUNT(*) AS est_count FROM d GROUP BY merchant_name
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM d)"""
_FEED_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_FEED_LINE = "^" + ",".join([_FEED_FIELD] * 8) + "$"
_FEED_NAMES = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type", "status",
               "merchant_name", "category"]
_FEED_VALUES = ",\n       ".join(
    f"NULLIF(CASE WHEN starts_with(regexp_extract(text, '{_FEED_LINE}', {i}), '\"') "
    f"THEN replace(regexp_extract(text, '{_FEED_LINE}', {i})[2:-2], '\"\"', '\"') "
    f"ELSE regexp_extract(text, '{_FEED_LINE}', {i}) END, '') AS f_{name}"
    for i, name in enumerate(_FEED_NAMES, start=1))
INGEST_TRANSACTION_FEED_SQL = f"""
WITH l AS (SELECT file_name, line_number,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS text
           FROM feed_lines WHERE line_number <> 1),
f AS (SELECT file_name, line_number, text, regexp_full_match(text, '{_FEED_LINE}') AS shape_ok,
       {_FEED_VALUES}
      FROM l),
v AS (SELECT *, CAST(try_strptime(f_transaction_date, '%Y-%m-%d') AS DATE) AS d,
             TRY_CAST(f_amount AS DECIMAL(10,2)) AS a FROM f)
SELECT f_transaction_id AS transaction_id, f_account_id AS account_id, d AS transaction_date, a AS amount,
       f_transaction_type AS transaction_type, f_status AS status, f_merchant_name AS merchant_name,
       f_category AS category, file_name, line_number
FROM v
WHERE text <> '' AND shape_ok
  AND (f_transaction_date IS NULL OR (regexp_full_match(f_transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                      AND d IS NOT NULL))
  AND (f_amount IS NULL OR (regexp_full_match(f_amount, '-?[0-9]+(\\.[0-9]{{1,2}})?') AND a IS NOT NULL))"""

DIM_DATE_SQL = """
WITH b AS (SELECT MIN(transaction_date) AS s, MAX(transaction_date) AS e FROM transactions),
d AS (SELECT CAST(g.generate_series AS DATE) AS date_day FROM b, generate_series(b.s, b.e, INTERVAL 1 DAY) g)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month, monthname(date_day) AS month_name,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
       dayname(date_day) AS day_name, CAST(weekofyear(date_day) AS INTEGER) AS week_of_year,
       dayofweek(date_day) IN (0, 6) AS is_weekend, CAST(date_trunc('month', date_day) AS DATE) AS month_start
FROM d"""


# Each distinct fraud flag with its account's rows of the seven UTC days before
# the flag's day, any status; status and type compared trimmed and lower-cased.
PRE_FLAG_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT account_id, flagged_at, reason, source,
                  CAST(timezone('UTC', flagged_at) AS DATE) AS flag_day
           FROM fraud_flags),
t AS (SELECT account_id, transaction_date, amount, lower(trim(status)) AS st,
             lower(trim(transaction_type)) AS ty
      FROM transactions WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT f.account_id, f.flagged_at, f.reason, f.source,
       CAST(f.flag_day - 7 AS DATE) AS window_start, CAST(f.flag_day - 1 AS DATE) AS window_end,
       COUNT(t.account_id) AS transaction_count,
       COUNT(*) FILTER (WHERE t.st = 'failed') AS failed_count,
       COUNT(*) FILTER (WHERE t.ty = 'transfer') AS transfer_count,
       CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.ty = 'transfer'), 0) AS DECIMAL(20,2)) AS transfer_amount,
       CAST(COALESCE(SUM(t.amount), 0) AS DECIMAL(20,2)) AS total_amount,
       COUNT(DISTINCT t.transaction_date) AS active_days
FROM f LEFT JOIN t ON t.account_id = f.account_id
  AND t.transaction_date >= f.flag_day - 7 AND t.transaction_date < f.flag_day
GROUP BY f.account_id, f.flagged_at, f.reason, f.source, f.flag_day"""


# Per UTC load day: completed rows loaded, and those the one-day look-back
# refresh never applies.  A load recomputes dates from the latest date seen by
# the loads before it minus one day (all dates on the first load); a row
# counts when it entered by the last load that recomputes its date.
LATE_ROW_IMPACT_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_day, transaction_date, amount, status
           FROM transactions),
c AS (SELECT load_day, transaction_date, amount,
             CASE WHEN transaction_date IS NULL OR load_day > transaction_date THEN load_day
                  ELSE transaction_date END AS entry
      FROM t WHERE status = 'completed'),
loads AS (SELECT DISTINCT load_day AS b FROM t WHERE load_day IS NOT NULL),
seen AS (SELECT l.b, (SELECT MAX(c.transaction_date) FROM c WHERE c.entry <= l.b) AS latest FROM loads l),
cut AS (SELECT b, LAG(latest) OVER (ORDER BY b) - 1 AS cutoff FROM seen),
last AS (SELECT d.transaction_date, MAX(cut.b) AS last_batch
         FROM (SELECT DISTINCT transaction_date FROM c WHERE transaction_date IS NOT NULL) d
         JOIN cut ON cut.cutoff IS NULL OR cut.cutoff <= d.transaction_date
         GROUP BY d.transaction_date),
marked AS (SELECT c.*, COALESCE(c.load_day IS NOT NULL AND c.entry <= l.last_batch, FALSE) AS applied
           FROM c LEFT JOIN last l ON l.transaction_date = c.transaction_date)
SELECT load_day, COUNT(*) AS loaded_rows,
       COUNT(*) FILTER (WHERE NOT applied) AS missed_rows,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT applied), 0) AS DECIMAL(20,2)) AS missed_amount,
       MIN(transaction_date) FILTER (WHERE NOT applied) AS oldest_missed_date,
       MAX(transaction_date) FILTER (WHERE NOT applied) AS newest_missed_date
FROM marked GROUP BY load_day ORDER BY load_day NULLS FIRST"""


CHECK_FACT_KEY_SQL = _with(
    "SELECT transaction_date, customer_id, account_id, COUNT(*) AS fact_rows FROM fact "
    "GROUP BY transaction_date, customer_id, account_id HAVING COUNT(*) > 1")

RISK_AT_TRANSACTION_DATE_SQL = f"""
WITH versions AS ({SNAPSHOT_CUSTOMER_HISTORY_SQL}),
owners AS (SELECT DISTINCT account_id, customer_id FROM accounts WHERE customer_id IS NOT NULL)
SELECT t.transaction_id, t.transaction_date, t.amount, t.account_id, o.customer_id, v.risk_category, v.credit_score,
       COALESCE(v.risk_category = 'high', FALSE) OR COALESCE(v.credit_score < 650, FALSE) AS risk_flag
FROM transactions t
LEFT JOIN owners o ON o.account_id = t.account_id
LEFT JOIN versions v ON v.customer_id = o.customer_id AND v.valid_from <= t.transaction_date
    AND (v.valid_to IS NULL OR v.valid_to > t.transaction_date)
WHERE t.status = 'completed'
"""

# The last feed row of a transaction by file and line, else the last loaded row of the log.
MERGE_TRANSACTION_FEED_SQL = f"""
WITH feed AS ({INGEST_TRANSACTION_FEED_SQL}),
fields AS (SELECT *, 1 AS origin, NULL::TIMESTAMPTZ AS loaded FROM feed WHERE transaction_id IS NOT NULL
           UNION ALL SELECT * EXCLUDE (ingested_at), NULL, NULL, 0, ingested_at FROM transactions)
SELECT * EXCLUDE (origin, loaded) FROM fields
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY origin DESC, file_name DESC, line_number DESC, loaded DESC) = 1"""
MONTHLY_ACCOUNT_STATEMENTS_SQL = """
WITH t AS (SELECT * FROM transactions QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1),
c AS (SELECT account_id, transaction_date AS d, amount, transaction_type AS kind FROM t WHERE status = 'completed'),
m AS (SELECT a.account_id, CAST(g.generate_series AS DATE) AS month_start FROM (SELECT DISTINCT account_id FROM accounts) a,
             generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) g),
s AS (SELECT m.account_id, m.month_start, COUNT(*) FILTER (WHERE c.d >= m.month_start) AS transaction_count,
             COALESCE(SUM(amount) FILTER (WHERE kind = 'credit' AND d >= month_start), 0) AS total_credits,
             COALESCE(SUM(amount) FILTER (WHERE kind = 'debit' AND d >= month_start), 0) AS total_debits,
             COALESCE(SUM(amount) FILTER (WHERE kind = 'transfer' AND d >= month_start), 0) AS total_transfers,
             COALESCE(SUM(CASE WHEN kind = 'debit' THEN amount * 0.01 WHEN kind = 'transfer' AND amount >= 1000 THEN amount * 0.005
                               WHEN kind = 'transfer' AND amount < 1000 THEN 2.5 ELSE 0 END) FILTER (WHERE d >= month_start), 0) AS total_fees,
             COALESCE(SUM(CASE kind WHEN 'credit' THEN amount WHEN 'debit' THEN -amount END) FILTER (WHERE d < month_start), 0) AS opening_net_change
      FROM m LEFT JOIN c ON c.account_id = m.account_id AND c.d < m.month_start + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT *, opening_net_change + total_credits - total_debits AS closing_net_change FROM s"""


def by_query() -> dict[str, str]:
    """Reference SQL by job name: every ``<NAME>_SQL`` constant of this module."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and name.isupper() and isinstance(value, str) and not name.startswith("_")}
