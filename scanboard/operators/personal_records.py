"""Everything the tables hold about each person, for requests of access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per table: the columns that hold a person's email, and the one that names their account.
PERSONAL_COLUMNS = {
    "accounts": (["email"], None),
    "profiles": (["email"], "user_id"),
    "leads": (["client_email"], None),
    "enquiries": (["email"], None),
    "subscriptions": ([], "boss_user_id"),
    "company_admins": ([], "user_id"),
    "portal_requests": (["email", "caller_email"], "caller_id"),
}


def personal_records(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per person and record about them.

    A person is an email address, in lower case without outer spaces.  A
    record is theirs if it holds that address or names an account with it.
    Returns ``email``, ``table_name``, ``row_key`` (the row's first column)
    and ``record`` (the row as JSON).
    """
    def clean(column: str):
        return F.lower(F.trim(column))

    logins = tables["accounts"].select(F.col("id").alias("_account"), clean("email").alias("_login")).distinct()
    found = []
    for name, (emails, account) in PERSONAL_COLUMNS.items():
        table = tables[name]
        record = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
        rows = table.select(F.array(*[clean(c) for c in emails]).cast("array<string>").alias("emails"),
                            (F.col(account) if account else F.lit(None).cast("string")).alias("_account"),
                            F.lit(name).alias("table_name"), F.col(table.columns[0]).cast("string").alias("row_key"),
                            record.alias("record"))
        direct = rows.select(F.explode("emails").alias("email"), "table_name", "row_key", "record")
        found.append(direct)
        if account:
            found.append(rows.join(logins, "_account").select(F.col("_login").alias("email"), "table_name", "row_key", "record"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.where(F.col("email") != "").distinct()
