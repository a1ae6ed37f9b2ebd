"""Integrity audits: the declared keys, required columns, references and value
domains checked as Spark jobs, plus catalogue consistency, transfer links and
the split of the feed into accepted and rejected postings.

Audits return ``(table_name, rule, violations)`` rows, one per rule, zeros
included. Each table is scanned once per audit: all rules on a table are
conditional counts inside one aggregate, unpivoted afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.rollups import count_rows, distinct_accounts

# Declared value sets.
ACCOUNT_TYPES = ("Savings", "Loan", "FixedDeposit")
ACCOUNT_STATUSES = ("Active", "Inactive")
DIRECTIONS = ("Credit", "Debit")
CHANNELS = ("ATM", "Branch", "MobileApp", "OnlineBanking", "InterbankPortal", "System")
LOAN_ONLY_COLUMNS = ("loan_amount", "term_months", "interest_rate")

# Required (NOT NULL) columns of each table, keys aside.
REQUIRED_COLUMNS = {
    "customer_profiles": ("national_id", "birth_date"),
    "bank_accounts": ("customer_id", "account_type", "creation_date", "account_status", "balance"),
    "txn_codes": ("label",),
    "account_txns": ("account_id", "created_time", "transaction_type", "transaction_code", "amount"),
}
PRIMARY_KEYS = {
    "customer_profiles": "customer_id",
    "bank_accounts": "account_id",
    "txn_codes": "transaction_code",
    "account_txns": "transaction_id",
}
# Feed columns a posting needs before it can be loaded.
TXN_REQUIRED = ("transaction_id", "account_id", "created_time", "transaction_type", "transaction_code", "amount")
TXN_COLUMNS = ("transaction_id", "account_id", "linked_transaction_id", "created_time", "transaction_type",
               "transaction_code", "amount", "channel", "received_time")

LOOKUP_SALTS = 16

AUDIT_SCHEMA = "table_name string, rule string, violations bigint"


def _unpivot(table: str, counts: DataFrame) -> DataFrame:
    """One-row frame of rule counts -> (table_name, rule, violations) rows."""
    rules = counts.columns
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                 F.coalesce(F.col(f"`{r}`"), F.lit(0)).cast("long").alias("violations"))
        for r in rules
    ])).alias("a")).select("a.*")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_primary_keys(customers: DataFrame, accounts: DataFrame, codes: DataFrame,
                       txns: DataFrame) -> DataFrame:
    """Rows minus distinct non-null keys: each NULL key and each surplus copy counts once."""
    frames = []
    for table, df in (("customer_profiles", customers), ("bank_accounts", accounts),
                      ("txn_codes", codes), ("account_txns", txns)):
        key = PRIMARY_KEYS[table]
        counts = df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias(f"primary_key:{key}"))
        frames.append(_unpivot(table, counts))
    return _union(frames)


def audit_not_null(customers: DataFrame, accounts: DataFrame, codes: DataFrame, txns: DataFrame) -> DataFrame:
    """NULLs in each required column; empty strings are not NULL."""
    frames = []
    for table, df in (("customer_profiles", customers), ("bank_accounts", accounts),
                      ("txn_codes", codes), ("account_txns", txns)):
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), True)).alias(f"not_null:{c}")
                          for c in REQUIRED_COLUMNS[table]])
        frames.append(_unpivot(table, counts))
    return _union(frames)


def _orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One-row count of child rows whose non-null ``key`` matches no parent key.

    Child rows are first counted per key, so a hot key is one row when it reaches
    the anti join.
    """
    per_key = child.filter(F.col(key).isNotNull()).groupBy(key).agg(count_rows(child).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(key)).distinct()
    return per_key.join(parents, key, "left_anti").agg(F.sum("_n").alias("violations"))


def audit_foreign_keys(customers: DataFrame, accounts: DataFrame, codes: DataFrame,
                       txns: DataFrame, by_month: DataFrame | None = None) -> DataFrame:
    """Non-null references to no parent: account -> customer, posting -> account, posting -> code.
    Where ``txns`` are a rollup by account, codes are looked up in another one, ``by_month``."""
    checks = (
        ("bank_accounts", "foreign_key:customer_id", accounts, "customer_id", customers, "customer_id"),
        ("account_txns", "foreign_key:account_id", txns, "account_id", accounts, "account_id"),
        ("account_txns", "foreign_key:transaction_code", txns if by_month is None else by_month, "transaction_code", codes, "transaction_code"),
    )
    frames = [
        _orphan_rows(child, key, parent, pkey).select(
            F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
            F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
        for table, rule, child, key, parent, pkey in checks
    ]
    return _union(frames)


def _outside(rows: DataFrame, col: str, allowed) -> F.Column:
    c = F.col(col)
    return count_rows(rows, c.isNotNull() & ~c.isin(*allowed))


def audit_domains(accounts: DataFrame, codes: DataFrame, txns: DataFrame) -> DataFrame:
    """Values outside the declared sets, and loan fields set on accounts that are not loans."""
    not_loan = ~F.coalesce(F.col("account_type") == "Loan", F.lit(False))
    account_counts = accounts.agg(
        _outside(accounts, "account_type", ACCOUNT_TYPES).alias("domain:account_type"),
        _outside(accounts, "account_status", ACCOUNT_STATUSES).alias("domain:account_status"),
        *[F.count(F.when(F.col(c).isNotNull() & not_loan, True)).alias(f"loan_only:{c}")
          for c in LOAN_ONLY_COLUMNS],
    )
    code_counts = codes.agg(
        _outside(codes, "account_type", ACCOUNT_TYPES).alias("domain:account_type"),
        _outside(codes, "transaction_type", DIRECTIONS).alias("domain:transaction_type"),
    )
    txn_counts = txns.agg(
        _outside(txns, "transaction_type", DIRECTIONS).alias("domain:transaction_type"),
        _outside(txns, "channel", CHANNELS).alias("domain:channel"),
    )
    return _union([_unpivot("bank_accounts", account_counts), _unpivot("txn_codes", code_counts),
                   _unpivot("account_txns", txn_counts)])


def integrity_audit(customers: DataFrame, accounts: DataFrame, codes: DataFrame, txns: DataFrame,
                    by_account: DataFrame | None = None, by_month: DataFrame | None = None) -> DataFrame:
    """All key, not-null, foreign-key and domain audits as one frame. Where both rollups of the postings are
    given, only keys and required columns are looked for in the postings themselves."""
    return _union([
        audit_primary_keys(customers, accounts, codes, txns),
        audit_not_null(customers, accounts, codes, txns),
        audit_foreign_keys(customers, accounts, codes, txns if by_account is None else by_account, by_month),
        audit_domains(accounts, codes, txns if by_month is None else by_month),
    ])


def audit_code_consistency(txns: DataFrame, codes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Postings that disagree with their code's catalogue entry in direction, channel or account type."""
    cat = codes.select("transaction_code", F.col("transaction_type").alias("_code_dir"),
                       F.split("channel", ",").alias("_code_channels"),
                       F.col("account_type").alias("_code_acct"))
    per_kind = txns.groupBy("transaction_code", "transaction_type", "channel").agg(F.count(F.lit(1)).alias("_n"))
    kinds = per_kind.join(cat, "transaction_code", "inner")
    channel_ok = F.array_contains("_code_channels", F.col("channel"))
    direction_bad = (F.col("transaction_type").isNotNull() & F.col("_code_dir").isNotNull()
                     & (F.col("transaction_type") != F.col("_code_dir")))
    channel_bad = (F.col("channel").isNotNull() & F.col("_code_channels").isNotNull() & ~channel_ok)
    kind_counts = kinds.agg(
        F.sum(F.when(direction_bad, F.col("_n")).otherwise(0)).alias("code_direction"),
        F.sum(F.when(channel_bad, F.col("_n")).otherwise(0)).alias("code_channel"),
    )
    per_account = txns.groupBy("account_id", "transaction_code").agg(F.count(F.lit(1)).alias("_n"))
    acct = distinct_accounts(accounts).select("account_id", "account_type")
    typed = per_account.join(acct, "account_id", "inner").join(cat, "transaction_code", "inner")
    type_bad = (F.col("account_type").isNotNull() & F.col("_code_acct").isNotNull()
                & (F.col("account_type") != F.col("_code_acct")))
    type_counts = typed.agg(F.sum(F.when(type_bad, F.col("_n")).otherwise(0)).alias("code_account_type"))
    rows = _unpivot("account_txns", kind_counts.crossJoin(type_counts))
    return rows.select("rule", "violations")


def audit_transfer_links(txns: DataFrame) -> DataFrame:
    """Paired postings whose link points to no posting ('missing') or is not returned ('not_mutual')."""
    links = txns.filter(F.col("linked_transaction_id").isNotNull()).select(
        "transaction_id", "linked_transaction_id").distinct()
    known = txns.select(F.col("transaction_id").alias("linked_transaction_id")).distinct().withColumn(
        "_exists", F.lit(True))
    back = links.select(F.col("linked_transaction_id").alias("transaction_id"),
                        F.col("transaction_id").alias("linked_transaction_id")).withColumn("_mutual", F.lit(True))
    checked = links.join(known, "linked_transaction_id", "left").join(
        back, ["transaction_id", "linked_transaction_id"], "left")
    problem = (F.when(F.col("_exists").isNull(), "missing")
               .when(F.col("_mutual").isNull(), "not_mutual"))
    return checked.select("transaction_id", "linked_transaction_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def null_required() -> Column:
    """'null_required' for postings that lack a required column, else NULL."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in TXN_REQUIRED])
    return F.when(any_null, "null_required")


def classify_postings(txns: DataFrame, accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """The feed with ``reason``: the first declared rule a posting breaks, NULL when it passes.

    'null_required', then 'unknown_account', then 'unknown_code'. Accounts are looked up
    by account_id and one of 16 salts, so the postings of a busy account spread over 16 tasks.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1)))
    known_accounts = accounts.select("account_id").distinct().select("account_id", salts.alias("_salt")).withColumn("_acct_ok", F.lit(True))
    known_codes = codes.select("transaction_code").distinct().withColumn("_code_ok", F.lit(True))
    salted = txns.withColumn("_salt", F.pmod(F.xxhash64("transaction_id", "received_time"), F.lit(LOOKUP_SALTS)).cast("int"))
    joined = salted.join(known_accounts, ["account_id", "_salt"], "left").join(known_codes, "transaction_code", "left")
    reason = F.coalesce(null_required(), F.when(F.col("_acct_ok").isNull(), "unknown_account").when(
        F.col("_code_ok").isNull(), "unknown_code"))
    return joined.select(*TXN_COLUMNS, reason.alias("reason"))


def quarantine_invalid_txns(txns: DataFrame, accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """Rejected postings with their first failing reason; repeats stay repeated."""
    return classify_postings(txns, accounts, codes).filter(F.col("reason").isNotNull())


# Reference SQL (DuckDB) over tables registered under their extract names.
AUDIT_PRIMARY_KEYS_SQL = """
SELECT 'customer_profiles' AS table_name, 'primary_key:customer_id' AS rule,
       count(*) - count(DISTINCT customer_id) AS violations FROM customer_profiles
UNION ALL SELECT 'bank_accounts', 'primary_key:account_id', count(*) - count(DISTINCT account_id) FROM bank_accounts
UNION ALL SELECT 'txn_codes', 'primary_key:transaction_code', count(*) - count(DISTINCT transaction_code)
          FROM txn_codes
UNION ALL SELECT 'account_txns', 'primary_key:transaction_id', count(*) - count(DISTINCT transaction_id)
          FROM account_txns
"""

AUDIT_NOT_NULL_SQL = """
SELECT 'customer_profiles' AS table_name, 'not_null:national_id' AS rule,
       count(*) FILTER (WHERE national_id IS NULL) AS violations FROM customer_profiles
UNION ALL SELECT 'customer_profiles', 'not_null:birth_date', count(*) FILTER (WHERE birth_date IS NULL)
          FROM customer_profiles
UNION ALL SELECT 'bank_accounts', 'not_null:customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'not_null:account_type', count(*) FILTER (WHERE account_type IS NULL)
          FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'not_null:creation_date', count(*) FILTER (WHERE creation_date IS NULL)
          FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'not_null:account_status', count(*) FILTER (WHERE account_status IS NULL)
          FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'not_null:balance', count(*) FILTER (WHERE balance IS NULL) FROM bank_accounts
UNION ALL SELECT 'txn_codes', 'not_null:label', count(*) FILTER (WHERE label IS NULL) FROM txn_codes
UNION ALL SELECT 'account_txns', 'not_null:account_id', count(*) FILTER (WHERE account_id IS NULL) FROM account_txns
UNION ALL SELECT 'account_txns', 'not_null:created_time', count(*) FILTER (WHERE created_time IS NULL)
          FROM account_txns
UNION ALL SELECT 'account_txns', 'not_null:transaction_type', count(*) FILTER (WHERE transaction_type IS NULL)
          FROM account_txns
UNION ALL SELECT 'account_txns', 'not_null:transaction_code', count(*) FILTER (WHERE transaction_code IS NULL)
          FROM account_txns
UNION ALL SELECT 'account_txns', 'not_null:amount', count(*) FILTER (WHERE amount IS NULL) FROM account_txns
"""

AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'bank_accounts' AS table_name, 'foreign_key:customer_id' AS rule, count(*) AS violations
FROM bank_accounts a WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT 'account_txns', 'foreign_key:account_id', count(*)
FROM account_txns t WHERE t.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id)
UNION ALL
SELECT 'account_txns', 'foreign_key:transaction_code', count(*)
FROM account_txns t WHERE t.transaction_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM txn_codes c WHERE c.transaction_code = t.transaction_code)
"""

AUDIT_DOMAINS_SQL = """
SELECT 'bank_accounts' AS table_name, 'domain:account_type' AS rule,
       count(*) FILTER (WHERE account_type NOT IN ('Savings', 'Loan', 'FixedDeposit')) AS violations
FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'domain:account_status',
       count(*) FILTER (WHERE account_status NOT IN ('Active', 'Inactive')) FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'loan_only:loan_amount',
       count(*) FILTER (WHERE loan_amount IS NOT NULL AND account_type IS DISTINCT FROM 'Loan') FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'loan_only:term_months',
       count(*) FILTER (WHERE term_months IS NOT NULL AND account_type IS DISTINCT FROM 'Loan') FROM bank_accounts
UNION ALL SELECT 'bank_accounts', 'loan_only:interest_rate',
       count(*) FILTER (WHERE interest_rate IS NOT NULL AND account_type IS DISTINCT FROM 'Loan') FROM bank_accounts
UNION ALL SELECT 'txn_codes', 'domain:account_type',
       count(*) FILTER (WHERE account_type NOT IN ('Savings', 'Loan', 'FixedDeposit')) FROM txn_codes
UNION ALL SELECT 'txn_codes', 'domain:transaction_type',
       count(*) FILTER (WHERE transaction_type NOT IN ('Credit', 'Debit')) FROM txn_codes
UNION ALL SELECT 'account_txns', 'domain:transaction_type',
       count(*) FILTER (WHERE transaction_type NOT IN ('Credit', 'Debit')) FROM account_txns
UNION ALL SELECT 'account_txns', 'domain:channel',
       count(*) FILTER (WHERE channel NOT IN ('ATM', 'Branch', 'MobileApp', 'OnlineBanking', 'InterbankPortal',
                                              'System')) FROM account_txns
"""

AUDIT_CODE_CONSISTENCY_SQL = """
WITH t AS (
  SELECT t.*, c.transaction_type AS code_dir, c.channel AS code_channels, c.account_type AS code_acct
  FROM account_txns t JOIN txn_codes c USING (transaction_code)),
acct AS (SELECT DISTINCT account_id, account_type FROM bank_accounts)
SELECT 'code_direction' AS rule,
       count(*) FILTER (WHERE transaction_type IS NOT NULL AND code_dir IS NOT NULL AND transaction_type <> code_dir)
         AS violations FROM t
UNION ALL SELECT 'code_channel',
       count(*) FILTER (WHERE channel IS NOT NULL AND code_channels IS NOT NULL
                        AND NOT list_contains(string_split(code_channels, ','), channel))
       FROM t
UNION ALL SELECT 'code_account_type',
       count(*) FILTER (WHERE a.account_type IS NOT NULL AND t.code_acct IS NOT NULL AND a.account_type <> t.code_acct)
       FROM t JOIN acct a USING (account_id)
"""

AUDIT_TRANSFER_LINKS_SQL = """
WITH links AS (SELECT DISTINCT transaction_id, linked_transaction_id FROM account_txns
               WHERE linked_transaction_id IS NOT NULL)
SELECT l.transaction_id, l.linked_transaction_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM account_txns t WHERE t.transaction_id = l.linked_transaction_id)
              THEN 'missing'
            WHEN NOT EXISTS (SELECT 1 FROM links b WHERE b.transaction_id = l.linked_transaction_id
                                                     AND b.linked_transaction_id = l.transaction_id)
              THEN 'not_mutual' END AS problem
FROM links l
WHERE problem IS NOT NULL
"""

QUARANTINE_INVALID_TXNS_SQL = """
SELECT t.*,
       CASE WHEN t.transaction_id IS NULL OR t.account_id IS NULL OR t.created_time IS NULL
                 OR t.transaction_type IS NULL OR t.transaction_code IS NULL OR t.amount IS NULL
              THEN 'null_required'
            WHEN NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id) THEN 'unknown_account'
            WHEN NOT EXISTS (SELECT 1 FROM txn_codes c WHERE c.transaction_code = t.transaction_code)
              THEN 'unknown_code' END AS reason
FROM account_txns t
WHERE reason IS NOT NULL
"""

INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (AUDIT_PRIMARY_KEYS_SQL, AUDIT_NOT_NULL_SQL, AUDIT_FOREIGN_KEYS_SQL,
                                     AUDIT_DOMAINS_SQL))
