"""DuckDB SQL fragments shared by the reference queries kept beside the jobs.

The reference queries restate each job's result in plain SQL over the same
tables; tests run them in DuckDB and compare.  These fragments spell out the
text readers the jobs use.
"""

# White space as the jobs define it: space, tab, newline, vertical tab, form
# feed, carriage return.
WS = r"[ \t\n\x0B\f\r]"
WS_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def qty(col: str) -> str:
    """Text read as a whole number truncated toward zero, else NULL."""
    return (rf"CASE WHEN regexp_full_match({col}, '{WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*') "
            rf"THEN try_cast(trunc(try_cast(trim({col}, {WS_CHARS}) AS DECIMAL(38, 18))) AS INTEGER) END")


def iso_date_ok(col: str) -> str:
    """Exactly yyyy-MM-dd and a real calendar date."""
    return (rf"coalesce(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            rf"AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL, false)")


def amount(col: str) -> str:
    """Money text read as DECIMAL(18, 2), else NULL."""
    return (rf"CASE WHEN regexp_full_match({col}, '-?[0-9]+(\.[0-9]{{1,2}})?') "
            rf"THEN try_cast({col} AS DECIMAL(18, 2)) END")


def ts_seconds(col: str) -> str:
    """Epoch seconds of exact yyyy-MM-dd HH:mm:ss text, else NULL."""
    return (rf"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            rf"THEN CAST(epoch(try_strptime({col}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END")


def line_reasons() -> str:
    """Failed line checks, in check order."""
    return (
        "list_filter([CASE WHEN NOT " + iso_date_ok("accounting_date") + " THEN 'bad_date' END, "
        "CASE WHEN NOT coalesce(" + qty("quantity") + " > 0, false) THEN 'bad_quantity' END, "
        "CASE WHEN NOT coalesce(regexp_full_match(invoice_id, '[0-9]{10}'), false) THEN 'bad_invoice_id' END, "
        "CASE WHEN NOT coalesce(regexp_full_match(invoice_line_number, '[1-9][0-9]{0,3}'), false) "
        "THEN 'bad_line_number' END, "
        "CASE WHEN NOT coalesce(regexp_full_match(erp_commodity_id, '[A-Z]{5}-[0-9]{5}'), false) "
        "THEN 'bad_commodity' END], lambda x: x IS NOT NULL)")


# Rates with their bounds as epoch seconds (``e``, ``x``), NULL when unreadable.
RATES_WITH_SECONDS_SQL = f"""
  SELECT *, {ts_seconds("rate_effective_date")} AS e, {ts_seconds("rate_expiry_date")} AS x
  FROM freight_rates"""

# The current version of every shipment: the last record by arrival, file and
# corrected fields (text in code-point order, NULL first).
CURRENT_SHIPMENTS_SQL = """
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC NULLS LAST,
             source_file COLLATE "C" DESC NULLS LAST, shipped_at COLLATE "C" DESC NULLS LAST,
             destination COLLATE "C" DESC NULLS LAST, carrier COLLATE "C" DESC NULLS LAST,
             origin COLLATE "C" DESC NULLS LAST) AS k
    FROM shipments) WHERE k = 1"""
