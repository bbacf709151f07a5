"""Jobs over raw shipped log lines (``log_lines``).

Every layout below is one regex, compiled once on the driver and matched
inside Spark (``rowsmith.operators.logs``).  Timestamps without a zone are read
as UTC explicitly, never through the session time zone.  Where a job must
count a redelivered line once, copies (equal ``line_id``) are removed with an
aggregation-based de-duplication, which combines map-side and so stays even
when one host sends a large share of the lines.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.errors import JobResult, observed
from rowsmith.functions.casts import NUMERIC_TEXT
from rowsmith.functions.patterns import compile_pattern, read_definition_folder
from rowsmith.operators import logs as lp
from rowsmith.operators.records import with_column_once
from rowsmith.sources.text import JSON_STRING_LINE, unquote
from rowsmith.sources.work import checkpoint_root, read_table, run_folder

APP_LOG = "/var/log/app/orders.log"
ZEEK_CONN = "/opt/zeek/logs/current/conn.log"

# Standard level words, each in lower case, capitalised or upper case.
LEVEL_WORDS = ["alert", "trace", "debug", "notice", "info", "warn", "warning", "err", "error",
               "crit", "critical", "fatal", "severe", "emerg", "emergency"]
LEVEL = "(?=[ACDEFINSTWacdefinstw])(?:" + "|".join(f"{w}|{w.capitalize()}|{w.upper()}" for w in sorted(LEVEL_WORDS, key=len, reverse=True)) + ")"
MONTHS = "(?=[ADFJMNOS])(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

APP_TIMESTAMP = (
    r"[0-9]{2}(?:[0-9]{2})?-(?:0?[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01]|[1-9])[T ]"
    r"(?:2[0-3]|[01]?[0-9]):?[0-5][0-9](?::(?:[0-5]?[0-9]|60)(?:[.,][0-9]+)?)?(?:Z|[+-](?:2[0-3]|[01]?[0-9]):?[0-5][0-9])?"
)
APP_LAYOUT = rf"(?<logdate>{APP_TIMESTAMP}) (?<loglevel>{LEVEL}) (?<message>.*)"

HTTPDATE = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
ACCESS_LAYOUT = (
    rf'(?<!\S)(?<client>\S++) (?<ident>\S++) (?<user>\S++) \[(?<time>{HTTPDATE})\] "(?<request>(?:[^"\\]++|\\.)*+)" '
    r'(?<status>\S+) (?<bytes>\S+)(?: (?<referrer>"(?:[^"\\]++|\\.)*+") (?<agent>"(?:[^"\\]++|\\.)*+"))?'
)
REQUEST_LINE = r"^(\w+) (\S+) HTTP/(\S+)\z"

SYSLOG_PROGRAM = r"[\x21-\x39\x3b-\x5a\x5c\x5e-\x7e]+"
BSD_SYSLOG = (
    rf"(?<logged_at>{MONTHS} +[0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}) (?<syslog_host>\S+) "
    rf"(?<program>{SYSLOG_PROGRAM})(?:\[(?<pid>[0-9]+)\])?: (?<message>.*)"
)
RFC5424 = (
    r"<(?<priority>[0-9]{1,3})>(?<version>[0-9]{1,2}) (?<logged_at>\S+) (?<syslog_host>\S+) (?<program>\S+) "
    r'(?<pid>\S+) (?<msgid>\S+) (?<structured_data>-|(?:\[(?:[^\]"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+\])+) (?<message>.*)'
)


def log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shipped log lines."""
    return read_table(spark, sf_dir, "log_lines")


def utc_time(text: Column, pattern: str) -> Column:
    """Parse zone-less time text as UTC (independent of the session time zone)."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def epoch_time(text: Column) -> Column:
    """Epoch seconds with a fraction to a timestamp, truncated to microseconds."""
    d = F.when(text.rlike(NUMERIC_TEXT), text.try_cast("decimal(38,9)"))
    return F.timestamp_micros(F.floor(d * F.lit(1000000)).cast("bigint"))


def dash_null(c: Column) -> Column:
    """Null for the placeholder '-'."""
    return F.when(c != "-", c)


def once_per_line(df: DataFrame) -> DataFrame:
    """Drop redelivered copies.

    Rows with equal ``line_id`` are whole copies, so any projection of them is
    equal too and a plain ``distinct`` keeps each line once.  Unlike
    de-duplicating on ``line_id`` alone (which needs ``first`` over text and
    so a sort-based aggregate), it runs as a hash aggregate with a map-side
    step that collapses copies before the shuffle.
    """
    return df.distinct()


def _parse(df: DataFrame, pattern: str, keep=("line_id",), text: Column | None = None, prefilter=None,
           keep_empty=False) -> DataFrame:
    cp = compile_pattern(pattern)
    return lp.parse_lines(df, "line", cp, keep=keep, prefilter=prefilter, keep_empty=keep_empty, text=text)


# --- reading -----------------------------------------------------------------

def unquote_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines as text, decoding lines that are exactly one JSON string."""
    return log_lines(spark, sf_dir).select("line_id", "host", "path", "line_no", unquote("line").alias("text"))


# --- application log ---------------------------------------------------------

def app_records(df: DataFrame, keep=("line_id",)) -> DataFrame:
    """Parse the application layout (after JSON-string decoding) into logdate, loglevel, message."""
    return _parse(df, APP_LAYOUT, keep=keep, text=unquote("line"))


def run_app_log_records(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> JobResult:
    """Parse the application log and store the parsed rows; counts processed lines and written rows."""
    lines, read = observed(log_lines(spark, sf_dir).where(F.col("path") == APP_LOG), processed=F.count(F.lit(1)))
    parsed, written = observed(app_records(lines), written=F.count(F.lit(1)))
    out = out_dir or run_folder(spark, "app_log_records")
    parsed.write.parquet(out)
    counters = spark.range(1).select(*(F.lit(n).alias(name) for name, n in (read.get | written.get).items()))
    return JobResult(spark.read.parquet(out), counter_frame=counters, extras={"path": out})


def app_log_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the application log and store the parsed rows; counts processed lines and written rows.

    Rejects and counters are stored in the run folder; ``run_app_log_records`` gives them as tables.
    """
    return run_app_log_records(spark, sf_dir).with_side_outputs("app_log_records")


def log_level_counts_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched application lines per host and level, each line_id once, with first and last logdate text."""
    src = log_lines(spark, sf_dir).where(F.col("path") == APP_LOG)
    parsed = app_records(src, keep=("line_id", "host"))
    return parsed.groupBy("host", "loglevel").agg(
        F.count_distinct("line_id").alias("lines"),
        F.min("logdate").alias("first_logdate"),
        F.max("logdate").alias("last_logdate"),
    )


def error_events_with_traces(spark: SparkSession, sf_dir: str, block: int = 1 << 16) -> DataFrame:
    """Attach stack-trace continuation lines to their head line and keep ERROR/FATAL events.

    Each line finds its head (the nearest preceding head of the same host) as an
    as-of lookup done in bounded pieces: windows run per (host, block of
    ``block`` line numbers), and a small per-block table carries the last head
    of earlier blocks, so no window ever holds a whole host.  Redelivered
    copies are removed first with an aggregation, which collapses them
    map-side, so even a line delivered millions of times never reaches a
    window as more than one row.  The parsed, windowed lines are checkpointed
    once (they feed both the per-block table and the events), and each event
    is one aggregation per owning head: its own fields plus its trace lines.
    """
    checkpoint_root(spark)
    # The de-duplication shuffle spreads the rows before the regex work, so no extra spread is needed.
    raw = read_table(spark, sf_dir, "log_lines")
    src = once_per_line(raw.where(F.col("path") == APP_LOG).select("line_id", "host", "line_no", "line"))
    cp = compile_pattern(APP_LAYOUT)
    with_parts = lp.with_groups(src, unquote("line"), cp, "__parts")
    cap = lp.capture_struct(F.col("__parts"), cp)
    lines = with_parts.select(
        "host", "line_no", "line",
        F.when(F.col("__parts").isNotNull(), F.struct(F.col("line_no").alias("head_no"), cap["loglevel"].alias("level"))).alias("head"),
        cap.alias("cap"),
    ).withColumn("block", F.floor(F.col("line_no") / F.lit(block)))
    running = Window.partitionBy("host", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("in_block_head", F.last("head", ignorenulls=True).over(running)).checkpoint(eager=True)

    block_heads = lines.groupBy("host", "block").agg(F.max("head").alias("block_last"))
    prev = Window.partitionBy("host").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_heads = block_heads.select("host", "block", F.max("block_last").over(prev).alias("prev_head"))
    owned = (
        lines.join(block_heads, ["host", "block"], "left")
        .withColumn("owner", F.coalesce(F.col("in_block_head"), F.col("prev_head")))
        .where(F.col("owner.level").isin("ERROR", "FATAL"))
    )
    is_head = F.col("head").isNotNull()
    events = owned.groupBy("host", F.col("owner.head_no").alias("line_no")).agg(
        F.max(F.when(is_head, F.col("cap"))).alias("cap"),
        F.array_sort(F.collect_list(F.when(~is_head, F.struct("line_no", "line")))).alias("t"),
    )
    return events.select(
        "host", "line_no", F.col("cap.logdate").alias("logdate"), F.col("cap.loglevel").alias("loglevel"),
        F.col("cap.message").alias("message"),
        F.when(F.size("t") > 0, F.array_join(F.transform("t", lambda x: x["line"]), "\n")).alias("trace"),
        F.size("t").cast("int").alias("trace_lines"),
    )


def merged_capture_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order reference, customer id and amount from several patterns merged per line."""
    src = log_lines(spark, sf_dir).where(F.col("path") == APP_LOG)
    patterns = [r"(?<order_ref>ORD-[0-9A-F]{8})", r"(?<customer>u-[0-9]{7})", r"total=(?<amount>[0-9]+\.[0-9]{2})"]
    return lp.merge_matches(src, "line", patterns, keep=("line_id",))


# User tokens for order acceptance lines.
ORDER_TOKENS = {"ORDERREF": r"ORD-[0-9A-F]{8}", "CUSTID": r"u-[0-9]{7}"}
ORDER_ACCEPTED = r"order %{ORDERREF:order_ref} accepted for %{CUSTID:customer} total=%{BASE10NUM:amount:double} (?<currency>[A-Za-z]+)"


def custom_token_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order acceptance lines parsed with user-defined tokens; amount as a double."""
    cp = compile_pattern(ORDER_ACCEPTED, definitions=ORDER_TOKENS)
    src = log_lines(spark, sf_dir).where(F.col("path") == APP_LOG)
    return lp.parse_lines(src, "line", cp, keep=("line_id",), prefilter="order ")


# Token files for order acceptance lines, and the tokens that override them.
TOKEN_FOLDER = Path(__file__).parent / "order_tokens"
CUSTOMER_TOKEN = {"CUSTID": "u-[0-9]{7}"}
ACCEPTED_BY_SERVICE = (
    r"%{LOGLEVEL:level} \[%{SERVICE:service}\] order %{ORDERREF:order_ref} accepted for %{CUSTID:customer} total=%{AMOUNT:amount}"
)


def pattern_folder_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order acceptance lines parsed with tokens from a folder of pattern files.

    Tokens given in code override the files, and the files override built-in
    tokens.  A pattern that names an unknown token fails before any line is read.
    """
    cp = compile_pattern(ACCEPTED_BY_SERVICE, definitions=read_definition_folder(TOKEN_FOLDER) | CUSTOMER_TOKEN)
    return lp.parse_lines(log_lines(spark, sf_dir), "line", cp, keep=("line_id",), prefilter=" accepted for ")


# --- web access ------------------------------------------------------------

def access_records(df: DataFrame, keep=("line_id",)) -> DataFrame:
    """Apache common/combined lines as typed columns; a non-integer status or byte count fails the job."""
    parsed = _parse(df, ACCESS_LAYOUT, keep=keep, keep_empty=True)
    req = F.col("request")
    is_line = req.rlike(REQUEST_LINE)
    status = F.col("status").try_cast("int")
    bytes_ = F.when(F.col("bytes") != "-", F.col("bytes").try_cast("bigint"))
    return parsed.select(
        *keep,
        "client",
        dash_null(F.col("ident")).alias("ident"),
        dash_null(F.col("user")).alias("user"),
        utc_time_with_zone(F.col("time")).alias("requested_at"),
        F.when(is_line, F.regexp_extract(req, REQUEST_LINE, 1)).alias("method"),
        F.when(is_line, F.regexp_extract(req, REQUEST_LINE, 2)).alias("url"),
        F.when(is_line, F.regexp_extract(req, REQUEST_LINE, 3)).alias("http_version"),
        F.when(~is_line, req).alias("raw_request"),
        F.when(status.isNull(), F.raise_error(F.concat(F.lit("status is not an integer: "), F.col("status")))).otherwise(status).alias("status"),
        F.when((F.col("bytes") != "-") & bytes_.isNull(), F.raise_error(F.concat(F.lit("bytes is not an integer: "), F.col("bytes")))).otherwise(bytes_).alias("bytes"),
        dash_null(unquoted(F.col("referrer"))).alias("referrer"),
        dash_null(unquoted(F.col("agent"))).alias("agent"),
    )


def unquoted(c: Column) -> Column:
    """A captured quoted field without its quotes; null when the field was absent."""
    return F.when(F.length(c) >= 2, F.substring(c, F.lit(2), F.length(c) - 2))


def utc_time_with_zone(text: Column) -> Column:
    """Access-log time (dd/MMM/yyyy:HH:mm:ss Z) as an instant."""
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def web_access_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apache common and combined access lines as typed request columns."""
    return access_records(log_lines(spark, sf_dir))


def http_status_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests, bytes and distinct clients per host and status, each line once."""
    parsed = access_records(log_lines(spark, sf_dir), keep=("line_id", "host"))
    once = once_per_line(parsed.select("line_id", "host", "status", "bytes", "client"))
    return once.groupBy("host", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("client").alias("clients"),
    )


def access_request_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line with a parsed HTTP request struct, null where the line carries none."""
    pattern = r'"(?<method>\w+) (?<url>\S+?)(?: HTTP/(?<http_version>[0-9.]+))?"'
    out = lp.parse_column(log_lines(spark, sf_dir), "line", pattern, "request")
    return out.select("line_id", "request")


# Text inside quotes; a quote in it is escaped.
_IN_QUOTES = r'(?:[^"\\]++|\\.)*+'
COMMON = (
    r'(?<!\S)(?<client>\S++) (?<ident>\S++) (?<user>\S++) \[(?<http_time>[^\]]*)\] '
    rf'"(?<request>{_IN_QUOTES})" (?<status>\S+) (?<bytes>\S+)'
)
_BROWSER = rf' "(?<referrer>{_IN_QUOTES})" "(?<agent>{_IN_QUOTES})"'
COMBINED = COMMON + _BROWSER


def multi_format_log_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combined access, common access, then application layout; the first match wins.

    Both access layouts are one pattern, whose last part tells them apart.
    """
    out = lp.first_match(log_lines(spark, sf_dir), "line", [f"{COMMON}(?<browser>{_BROWSER})?", APP_LAYOUT],
                         labels=["common", "app"], keep=("line_id",), keep_empty=True, needs=['] "', None])
    combined = F.coalesce(F.col("browser") != "", F.lit(False))
    return out.select(
        "line_id", F.when(combined, F.lit("combined")).otherwise(F.col("format")).alias("format"),
        "client", "ident", "user", "http_time", "request", "status", "bytes",
        F.when(combined, F.col("referrer")).alias("referrer"), F.when(combined, F.col("agent")).alias("agent"),
        "logdate", "loglevel", F.nullif(F.col("message"), F.lit("")).alias("message"),
    )


# --- syslog ------------------------------------------------------------------

def syslog_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """BSD and RFC 5424 syslog lines in one table (BSD tried first)."""
    out = lp.first_match(log_lines(spark, sf_dir), "line", [BSD_SYSLOG, RFC5424], labels=["bsd", "rfc5424"],
                         keep=("line_id",), keep_empty=True)
    rfc = F.col("format") == "rfc5424"
    return out.select(
        "line_id", "format",
        F.col("priority").try_cast("int").alias("priority"),
        F.col("version").try_cast("int").alias("version"),
        "logged_at", "syslog_host", "program",
        F.when(rfc, dash_null(F.col("pid"))).otherwise(F.nullif(F.col("pid"), F.lit(""))).alias("pid"),
        dash_null(F.col("msgid")).alias("msgid"),
        dash_null(F.col("structured_data")).alias("structured_data"),
        "message",
    )


def syslog_optional_pid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """BSD syslog with an optional pid kept as empty text when absent."""
    out = _parse(log_lines(spark, sf_dir), BSD_SYSLOG, keep_empty=True)
    return out.select("line_id", "syslog_host", "program", F.coalesce(F.col("pid"), F.lit("")).alias("pid"), "message")


SESSION = BSD_SYSLOG.replace(
    "(?<message>.*)", r"(?<module>[^\s(]+)\((?<caller>[^)]*)\): session (?<action>\S+) for user (?<user>[^\s()\[\]]+)")
CRON_RUN = BSD_SYSLOG.replace("(?<message>.*)", r"\((?<user>[^\s()\[\]]+)\) (?<action>[A-Z][A-Z ]*) \((?<command>.*)\)")


def session_cron_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Login sessions and scheduled jobs from syslog: who did what on which host."""
    out = lp.first_match(log_lines(spark, sf_dir), "line", [SESSION, CRON_RUN], labels=["session", "cron"],
                         keep=("line_id",), label_column="kind")
    return out.select("line_id", "kind", "logged_at", "syslog_host", "program", F.col("pid").try_cast("int").alias("pid"),
                      "user", "action", "module", "caller", "command")


# --- one timeline for all layouts ---------------------------------------------------

_MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_MON = "(" + "|".join(_MONTH_NAMES) + ")"
_CLOCK = r"([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
_OFFSET = r"(?:(Z)| ?([+-][0-9]{2}):?([0-9]{2})(?![0-9]))?"
# Layout name -> (regex, its groups as "year|month|day|clock").
TIME_LAYOUTS = {
    "iso": (rf"([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})[T ]{_CLOCK}", "$1|$2|$3|$4"),
    "http": (rf"([0-9]{{2}})/{_MON}/([0-9]{{4}}):{_CLOCK}", "$3|$2|$1|$4"),
    "day": (rf"([0-9]{{2}})(?:-{_MON}-| {_MON} )([0-9]{{4}}) {_CLOCK}", "$4|$2$3|$1|$5"),
    "bsd": (rf"{_MON} +([0-9]{{1,2}}) {_CLOCK}", "|$1|$2|$3"),
    "short": (rf"([0-9]{{2}})-{_MON} ([0-9]{{2}}:[0-9]{{2}})", "|$2|$1|$3:00"),
}
EPOCH_START = r"^\[?([0-9]{10}(?:\.[0-9]+)?)(?![0-9])"


def event_time(line: Column, near: Column) -> Column:
    """The leftmost possible time in a line, as a struct of ``layout`` and ``time``; null when there is none.

    A time without an offset is UTC.  One without a year takes the year that
    brings it nearest to ``near``.
    """
    ungrouped = [regex.replace("(?:", "(").replace("(", "(?:") for regex, _ in TIME_LAYOUTS.values()]
    anywhere = rf"(?<![0-9])(?:{'|'.join(ungrouped)})(?![0-9])(?:Z| ?[+-][0-9]{{2}}:?[0-9]{{2}}(?![0-9]))?"

    def parts(text: Column) -> Column:
        for name, (regex, order) in TIME_LAYOUTS.items():
            zone = regex.count("(") - regex.count("(?") + 1
            text = F.regexp_replace(text, rf"^{regex}{_OFFSET}\z", f"{name}|{order}|${zone}${zone + 1}|${zone + 2}")
        return F.split(text, r"\|", -1)

    def resolved(part: Column) -> Column:
        month = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, _MONTH_NAMES)), part[2]), F.lit(0)).cast("string"), part[2])
        zone = F.when(part[5].isin("", "Z"), F.lit("Z")).otherwise(F.concat(part[5], F.lit(":"), part[6]))
        years = F.when(part[1] == "", F.transform(F.sequence(F.lit(-4), F.lit(4)), lambda n: (F.year(near) + n).cast("string"))).otherwise(F.array(part[1]))
        times = F.array_compact(F.transform(years, lambda y: F.concat(y, F.lit("-"), month, F.lit("-"), part[3], F.lit("T"), part[4], zone).try_cast("timestamp")))
        nearest = F.array_min(F.transform(times, lambda t: F.struct(F.abs(F.unix_micros(t) - F.unix_micros(near)).alias("gap"), t.alias("time"))))
        return F.struct(part[0].alias("layout"), nearest["time"].alias("time"))

    epoch = F.nullif(F.regexp_extract(line, EPOCH_START, 1), F.lit(""))
    # one step after the other, so each regex runs once for each candidate
    candidates = F.transform(F.transform(F.regexp_extract_all(line, F.lit(anywhere), F.lit(0)), parts), resolved)
    return F.when(epoch.isNotNull(), F.struct(F.lit("epoch").alias("layout"), epoch_time(epoch).alias("time"))).otherwise(
        F.get(F.filter(candidates, lambda c: c["time"].isNotNull()), 0))


def log_event_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The UTC event time of every shipped line, whatever its layout, and how late the line arrived."""
    lines = log_lines(spark, sf_dir).select("line_id", "shipped_at", "line")
    timed = with_column_once(lines, "found", event_time(F.col("line"), F.col("shipped_at")))
    at = F.date_trunc("millisecond", F.col("found.time"))
    return timed.select(
        "line_id", at.alias("event_time"), F.col("found.layout").alias("layout"),
        F.floor((F.unix_micros("shipped_at") - F.unix_micros(at)) / 1000).alias("lag_ms"),
    )


# --- application frames and servers ---------------------------------------------

JAVA_ID = r"[\p{L}_$][\p{L}\p{N}_$]*"
STACK_FRAME = rf"\s*at (?<class_name>(?:{JAVA_ID}\.)*{JAVA_ID})\.(?<method>{JAVA_ID})\((?<file>[^:)]*)(?::(?<line_number>[0-9]+))?\)"


def java_stack_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class, method, file and line number of Java stack-frame lines, each line_id once."""
    src = log_lines(spark, sf_dir)
    parsed = _parse(src, STACK_FRAME, keep=("line_id", "host", "line_no"), keep_empty=True, prefilter="at ")
    frames = parsed.select(
        "line_id", "host", "line_no", "class_name", "method", F.coalesce(F.col("file"), F.lit("")).alias("file"),
        F.nullif(F.col("line_number"), F.lit("")).try_cast("int").alias("line_number"),
    )
    return once_per_line(frames)


POSTGRES = r"(?<pg_time>[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) UTC \[(?<pid>[0-9]+)\] (?<db_user>[^@\s]+)@(?<db_name>\S+) (?<level>[A-Z]+):  (?<message>.*)"
REDIS = r"(?<![0-9])(?<pid>[0-9]++):[A-Za-z] (?<redis_time>[0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) (?<level>[.*#-]) (?<message>.*)"


def database_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """PostgreSQL and Redis server lines: engine, UTC time, pid, level, user, database, duration, message."""
    out = lp.first_match(log_lines(spark, sf_dir), "line", [POSTGRES, REDIS], labels=["postgresql", "redis"],
                         keep=("line_id",), label_column="engine")
    return out.select(
        "line_id", "engine",
        F.coalesce(utc_time(F.col("pg_time"), "yyyy-MM-dd HH:mm:ss.SSS"),
                   utc_time(F.col("redis_time"), "dd MMM yyyy HH:mm:ss.SSS")).alias("logged_at"),
        F.col("pid").try_cast("int").alias("pid"), "level", "db_user", "db_name",
        F.when(F.col("message").startswith("duration: "),
               F.nullif(F.regexp_extract("message", r"^duration: ([0-9]+(?:\.[0-9]+)?) ms", 1), F.lit("")).try_cast("double")
               ).alias("duration_ms"),
        F.coalesce(F.col("message"), F.lit("")).alias("message"),
    )


def firewall_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kernel packet-filter lines: interfaces, addresses, protocol, ports, length, TTL, SYN flag."""
    src = log_lines(spark, sf_dir)
    tail = F.regexp_extract("line", r"IN=(?=.* OUT=)(?=.* SRC=)(.*)", 1)
    rows = src.where(F.col("line").rlike(r"IN=(?=.* OUT=)(?=.* SRC=)")).select(
        "line_id", "host", F.split(F.concat(F.lit("IN="), tail), " ").alias("t")
    )

    def value(key: str) -> Column:
        prefix = key + "="
        return F.get(F.transform(F.filter("t", lambda x: x.startswith(prefix)),
                                 lambda x: F.substring(x, len(prefix) + 1, 1 << 30)), 0)

    return rows.select(
        "line_id", "host",
        value("IN").alias("in_iface"),
        F.nullif(value("OUT"), F.lit("")).alias("out_iface"),
        value("MAC").alias("mac"),
        value("SRC").alias("src"), value("DST").alias("dst"),
        value("LEN").try_cast("int").alias("len"), value("TTL").try_cast("int").alias("ttl"),
        value("PROTO").alias("proto"),
        value("SPT").try_cast("int").alias("spt"), value("DPT").try_cast("int").alias("dpt"),
        F.array_contains("t", "SYN").alias("syn"),
    )


ZEEK_FIELDS = ["ts", "uid", "orig_h", "orig_p", "resp_h", "resp_p", "proto", "service", "duration",
               "orig_bytes", "resp_bytes", "conn_state"]
ZEEK_NUMERIC = ["ts", "orig_p", "resp_p", "duration", "orig_bytes", "resp_bytes"]


def run_zeek_conn_logs(spark: SparkSession, sf_dir: str) -> JobResult:
    """Tab-separated connection records as typed columns; malformed records rejected and counted."""
    src = log_lines(spark, sf_dir).where(F.col("path") == ZEEK_CONN).select("line_id", F.split("line", "\t", -1).alias("f"))
    raw = {name: F.when(F.get("f", i) != "-", F.get("f", i)) for i, name in enumerate(ZEEK_FIELDS)}
    bad_number = F.lit(False)
    for name in ZEEK_NUMERIC:
        bad_number = bad_number | (raw[name].isNotNull() & ~raw[name].rlike(NUMERIC_TEXT))
    flagged = src.select(
        "line_id", *[raw[n].alias(n) for n in ZEEK_FIELDS],
        ((F.size("f") < 12) | F.coalesce(bad_number, F.lit(False))).alias("__rejected"),
    )
    counted, seen = observed(flagged, processed=F.count(F.lit(1)), rejected=F.count_if("__rejected"))
    good = counted.where(~F.col("__rejected"))
    result = good.select(
        "line_id",
        epoch_time(F.col("ts")).alias("ts"),
        "uid", "orig_h", F.col("orig_p").try_cast("int").alias("orig_p"),
        "resp_h", F.col("resp_p").try_cast("int").alias("resp_p"),
        "proto", "service", F.col("duration").try_cast("double").alias("duration"),
        F.col("orig_bytes").try_cast("bigint").alias("orig_bytes"),
        F.col("resp_bytes").try_cast("bigint").alias("resp_bytes"),
        "conn_state",
    )
    return JobResult(result, flagged.where(F.col("__rejected")).select("line_id"), seen=seen)


def zeek_conn_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tab-separated connection records as typed columns; malformed records rejected and counted.

    Rejects and counters are stored in the run folder; ``run_zeek_conn_logs`` gives them as tables.
    """
    return run_zeek_conn_logs(spark, sf_dir).with_side_outputs("zeek_conn_logs")


EXIM_ARRIVAL = r"(?<exim_time>[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) (?<exim_id>\S+) <= (?<sender>\S+)(?<rest>.*)"
NAGIOS_ALERT = r"\[(?<epoch>[0-9]+)\] SERVICE ALERT: (?<alert_host>[^;]*);(?<service>[^;]*);(?<state>[^;]*);(?<state_type>[^;]*);(?<attempt>[^;]*);(?<output>.*)"


def mail_and_alert_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exim message arrivals and Nagios service alerts as one operations event table."""
    out = lp.first_match(log_lines(spark, sf_dir), "line", [EXIM_ARRIVAL, NAGIOS_ALERT],
                         labels=["exim_arrival", "nagios_service_alert"], keep=("line_id",), label_column="kind")
    rest = F.coalesce(F.col("rest"), F.lit(""))

    def field(key: str) -> Column:
        return F.when(F.col("kind") == "exim_arrival", F.nullif(F.regexp_extract(rest, r"(?:^| )" + key + r"=(\S*)", 1), F.lit("")))

    return out.select(
        "line_id", "kind",
        F.coalesce(utc_time(F.col("exim_time"), "yyyy-MM-dd HH:mm:ss"),
                   F.timestamp_seconds(F.col("epoch").try_cast("bigint"))).alias("logged_at"),
        "exim_id", "sender",
        field("H").alias("relay_host"), field("P").alias("protocol"),
        field("S").try_cast("bigint").alias("size"), field("id").alias("header_id"),
        "alert_host", "service", "state", "state_type",
        F.col("attempt").try_cast("int").alias("attempt"),
        F.when(F.col("kind") == "nagios_service_alert", F.coalesce(F.col("output"), F.lit(""))).alias("output"),
    )


HAPROXY = (
    r"haproxy\[[0-9]+\]: (?<client_ip>\S+):(?<client_port>[0-9]+) \[(?<accept_time>[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})\] "
    r"(?<frontend>\S+) (?<backend>[^/\s]+)/(?<server>\S+) [^/\s]+/[^/\s]+/[^/\s]+/[^/\s]+/\+?(?<total_ms>-?[0-9]+) "
    r'(?<status>-?[0-9]+) \+?(?<bytes>[0-9]+) \S+ \S+ (?<termination>\S+) \S+ \S+ "(?<request>[^"]*)"'
)
ELB = (
    r"(?<elb_time>[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z) (?<lb_name>\S+) (?<client_ip>\S+):(?<client_port>[0-9]+) "
    r"(?<backend_addr>\S+) \S+ \S+ \S+ (?<status>\S+) (?<backend_status>\S+) \S+ (?<bytes>\S+) "
    r'"(?<request>[^"]*)" "[^"]*" \S+ \S+'
)


def load_balancer_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HAProxy HTTP and cloud load-balancer access lines in one table."""
    out = lp.first_match(log_lines(spark, sf_dir), "line", [HAPROXY, ELB], labels=["haproxy", "elb"],
                         keep=("line_id",), label_column="source", needs=["haproxy[", '" "'])
    return out.select(
        "line_id", "source",
        F.coalesce(utc_time(F.col("accept_time"), "dd/MMM/yyyy:HH:mm:ss.SSS"), F.col("elb_time").try_cast("timestamp")).alias("logged_at"),
        "client_ip", F.col("client_port").try_cast("int").alias("client_port"),
        F.col("status").try_cast("int").alias("status"), F.col("bytes").try_cast("bigint").alias("bytes"),
        "request", "frontend", "backend", "server",
        F.col("total_ms").try_cast("int").alias("total_ms"), "termination", "lb_name",
        dash_null(F.col("backend_addr")).alias("backend_addr"),
        F.col("backend_status").try_cast("int").alias("backend_status"),
    )


SQUID = (
    r"(?<![0-9])(?<epoch>[0-9]++\.[0-9]++) +(?<elapsed_ms>[0-9]++) +(?<client>\S+) +(?<result_code>[^/\s]+)/(?<status>[0-9]+) +"
    r"(?<bytes>[0-9]+) +(?<method>\S+) +(?<url>\S+) +(?<user>\S+) +(?<hierarchy>[^/\s]+)/(?<peer>\S+) +(?<content_type>\S+)"
)


def squid_access_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Squid native access lines."""
    out = _parse(log_lines(spark, sf_dir), SQUID)
    return out.select(
        "line_id", epoch_time(F.col("epoch")).alias("logged_at"),
        F.col("elapsed_ms").try_cast("int").alias("elapsed_ms"), "client", "result_code",
        F.col("status").try_cast("int").alias("status"), F.col("bytes").try_cast("bigint").alias("bytes"),
        "method", "url", dash_null(F.col("user")).alias("user"), "hierarchy",
        dash_null(F.col("peer")).alias("peer"), dash_null(F.col("content_type")).alias("content_type"),
        F.col("result_code").contains("HIT").alias("cache_hit"),
    )


BIND_QUERY = (
    r"(?<time>[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) client (?:@0x[0-9a-fA-F]+ )?"
    r"(?<client>[^\s#]+)#(?<client_port>[0-9]+)(?: \([^)]*\))?: query: (?<qname>\S+) IN (?<qtype>\S+) (?<flags>\S+) \((?<server>[^)]*)\)"
)


def dns_query_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """BIND query-log lines."""
    out = _parse(log_lines(spark, sf_dir), BIND_QUERY, prefilter=" query: ")
    return out.select(
        "line_id", utc_time(F.col("time"), "dd-MMM-yyyy HH:mm:ss.SSS").alias("logged_at"), "client",
        F.col("client_port").try_cast("int").alias("client_port"), "qname", "qtype", "flags", "server",
        F.col("flags").startswith("+").alias("recursion_desired"),
    )


MONGODB = (
    r"(?<time>[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}) (?<severity>[FEWID]) "
    r"(?<component>[A-Z-]+) +\[(?<context>[^\]]*)\] (?<message>.*)"
)


def mongodb_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """MongoDB text log lines with slow-operation duration."""
    out = _parse(log_lines(spark, sf_dir), MONGODB, keep_empty=True)
    msg = F.coalesce(F.col("message"), F.lit(""))
    return out.select(
        "line_id", F.try_to_timestamp(F.col("time"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")).alias("logged_at"),
        "severity", "component", "context", msg.alias("message"),
        F.nullif(F.regexp_extract(msg, r"([0-9]+)ms\z", 1), F.lit("")).try_cast("bigint").alias("duration_ms"),
    )


ASA = r"%ASA-(?<severity>[0-9])-(?<message_id>[0-9]{6}): (?<message>.*)"


def asa_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cisco ASA messages; connection endpoints for build and teardown messages."""
    out = _parse(log_lines(spark, sf_dir), ASA, keep=("line_id", "host"), prefilter="%ASA-", keep_empty=True)
    msg = F.coalesce(F.col("message"), F.lit(""))
    conn = F.col("message_id").isin("302013", "302014")

    def grab(p: str, i: int = 1) -> Column:
        return F.when(conn, F.nullif(F.regexp_extract(msg, p, i), F.lit("")))

    return out.select(
        "line_id", "host", F.col("severity").try_cast("int").alias("severity"), "message_id", msg.alias("message"),
        grab(r"^(\S+)").alias("action"),
        grab(r"(\S+) connection").alias("protocol"),
        grab(r"connection ([0-9]+)").try_cast("bigint").alias("conn_id"),
        grab(r"for [^:\s]+:([^/\s]+)/([0-9]+)").alias("src_ip"),
        grab(r"for [^:\s]+:([^/\s]+)/([0-9]+)", 2).try_cast("int").alias("src_port"),
        grab(r"to [^:\s]+:([^/\s]+)/([0-9]+)").alias("dst_ip"),
        grab(r"to [^:\s]+:([^/\s]+)/([0-9]+)", 2).try_cast("int").alias("dst_port"),
    )


RUBY_LOGGER = (
    r"(?<sev>[A-Z]), \[(?<time>[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+) #(?<pid>[0-9]+)\] +"
    r"(?<level>[A-Za-z]+) -- (?<progname>.*?): (?<message>.*)"
)
RAILS_STARTED = r'^Started (\S+) "([^"]*)" for (\S+) at '
RAILS_PROCESSING = r"^Processing by ([^#\s]+)#(\S+) as (\S+)"
RAILS_COMPLETED = r"^Completed ([0-9]+) (?:.*? )?in ([0-9]+)ms"


def ruby_rails_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ruby logger lines and the Rails request start, routing and completion events inside them."""
    out = _parse(log_lines(spark, sf_dir), RUBY_LOGGER, keep_empty=True)
    msg = F.coalesce(F.col("message"), F.lit(""))
    req_id = F.nullif(F.regexp_extract(msg, r"^\[([^\]]*)\] ", 1), F.lit(""))
    body = F.regexp_replace(msg, r"^\[[^\]]*\] ", "")
    started, processing, completed = body.rlike(RAILS_STARTED), body.rlike(RAILS_PROCESSING), body.rlike(RAILS_COMPLETED)

    def part(p: str, i: int, cond: Column) -> Column:
        return F.when(cond, F.regexp_extract(body, p, i))

    return out.select(
        "line_id",
        F.concat(F.col("time"), F.lit("Z")).try_cast("timestamp").alias("logged_at"),
        F.col("pid").try_cast("int").alias("pid"), "level",
        F.nullif(F.col("progname"), F.lit("")).alias("progname"),
        req_id.alias("request_id"), msg.alias("message"),
        F.when(started, F.lit("started")).when(processing, F.lit("processing")).when(completed, F.lit("completed")).alias("event"),
        part(RAILS_STARTED, 1, started).alias("method"),
        part(RAILS_STARTED, 2, started).alias("path"),
        part(RAILS_STARTED, 3, started).alias("client"),
        part(RAILS_PROCESSING, 1, processing).alias("controller"),
        part(RAILS_PROCESSING, 2, processing).alias("action"),
        part(RAILS_PROCESSING, 3, processing).alias("format"),
        part(RAILS_COMPLETED, 1, completed).try_cast("int").alias("status"),
        part(RAILS_COMPLETED, 2, completed).try_cast("int").alias("duration_ms"),
    )


TOMCAT = (
    r"(?<time>[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) (?<level>[A-Z]+) \[(?<thread>[^\]]*)\] "
    rf"(?<logger>(?:{JAVA_ID}\.)*{JAVA_ID}) (?<message>.*)"
)


def tomcat_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tomcat server log lines with logging class, method and reported duration."""
    out = _parse(log_lines(spark, sf_dir), TOMCAT, keep_empty=True)
    msg = F.coalesce(F.col("message"), F.lit(""))
    return out.select(
        "line_id", utc_time(F.col("time"), "dd-MMM-yyyy HH:mm:ss.SSS").alias("logged_at"), "level",
        F.coalesce(F.col("thread"), F.lit("")).alias("thread"),
        F.nullif(F.regexp_extract("logger", r"^(.*)\.[^.]*\z", 1), F.lit("")).alias("class_name"),
        F.regexp_extract("logger", r"([^.]*)\z", 1).alias("method"),
        msg.alias("message"),
        F.nullif(F.regexp_extract(msg, r"\[([0-9]+)\] (?:milliseconds|ms)", 1), F.lit("")).try_cast("bigint").alias("duration_ms"),
    )


_FLOW = r"(?<src_ip>[^/\s]+)/(?<src_port>[0-9]+)->(?<dst_ip>[^/\s]+)/(?<dst_port>[0-9]+) (?<service>\S+) "
_NAT = (r"(?<nat_src_ip>[^/\s]+)/(?<nat_src_port>[0-9]+)->\S+ \S+ \S+ (?<protocol>[0-9]+) (?<policy>\S+) "
        r"(?<from_zone>\S+) (?<to_zone>\S+) (?<session_id>[0-9]+)")
JUNOS_CREATE = "RT_FLOW_SESSION_CREATE: session created " + _FLOW + _NAT
JUNOS_CLOSE = "RT_FLOW_SESSION_CLOSE: session closed (?<reason>.+?): " + _FLOW + _NAT
JUNOS_DENY = ("RT_FLOW_SESSION_DENY: session denied " + _FLOW +
              r"(?<protocol>[0-9]+)\([0-9]+\) (?<policy>\S+) (?<from_zone>\S+) (?<to_zone>\S+)")


def junos_flow_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Junos flow session create, close and deny messages."""
    out = lp.first_match(log_lines(spark, sf_dir), "line", [JUNOS_CREATE, JUNOS_CLOSE, JUNOS_DENY],
                         labels=["create", "close", "deny"], keep=("line_id", "host"), label_column="event")
    return out.select(
        "line_id", "host", "event", "reason", "src_ip", F.col("src_port").try_cast("int").alias("src_port"),
        "dst_ip", F.col("dst_port").try_cast("int").alias("dst_port"), "service", "nat_src_ip",
        F.col("nat_src_port").try_cast("int").alias("nat_src_port"),
        F.col("protocol").try_cast("int").alias("protocol"), "policy", "from_zone", "to_zone",
        F.col("session_id").try_cast("bigint").alias("session_id"),
    )


BACULA = r"(?<logged_at>[0-9]{2}-[A-Za-z]{3} [0-9]{2}:[0-9]{2}) (?<daemon>\S+) JobId (?<job_id>[0-9]+): (?<message>.*)"


def bacula_job_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backup job log lines: daemon, job id, severity, job name, message."""
    out = _parse(log_lines(spark, sf_dir), BACULA, keep_empty=True, prefilter=" JobId ")
    msg = F.coalesce(F.col("message"), F.lit(""))
    return out.select(
        "line_id", "logged_at", "daemon", F.col("job_id").try_cast("bigint").alias("job_id"),
        F.when(msg.startswith("Fatal error:"), F.lit("fatal")).when(msg.startswith("Error:"), F.lit("error"))
        .otherwise(F.lit("info")).alias("severity"),
        F.when(msg.startswith("Start Backup JobId "), F.nullif(F.regexp_extract(msg, r"Job=(\S*)", 1), F.lit(""))).alias("job_name"),
        msg.alias("message"),
    )


# --- token search ---------------------------------------------------------------

IPV4_ANY = r"(?<![0-9])(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9])"
EMAIL_ANY = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9][A-Za-z0-9-]*)*"
MAC_ANY = r"[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}"
LEVEL_ANY = rf"(?<![A-Za-z0-9_]){LEVEL}(?![A-Za-z0-9_])"


def extract_log_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First IPv4 address, email address, MAC address and level word of every line."""
    def first(p: str) -> Column:
        return F.nullif(F.regexp_extract("line", "(" + p + ")", 1), F.lit(""))

    return log_lines(spark, sf_dir).select(
        "line_id", first(IPV4_ANY).alias("ipv4"), first(EMAIL_ANY).alias("email"),
        first(MAC_ANY).alias("mac"), first(LEVEL_ANY).alias("level"),
    )


CATALOGUE_SYSLOG = r"%{SYSLOGTIMESTAMP:timestamp} %{SYSLOGHOST:logsource} %{SYSLOGPROG}: %{GREEDYDATA:syslog_message}"


def all_token_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Syslog lines parsed with a catalogue pattern, also emitting every nested token it matched."""
    cp = compile_pattern(CATALOGUE_SYSLOG, named_only=False)
    return lp.parse_lines(log_lines(spark, sf_dir), "line", cp, keep=("line_id",))


# --- reference SQL (DuckDB, tables registered as views under their names) ------------------

BACULA_JOB_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line, '([0-9]{2}-[A-Za-z]{3} [0-9]{2}:[0-9]{2}) (\S+) JobId ([0-9]+): (.*)',
                                 ['logged_at', 'daemon', 'job_id', 'message']) AS r
  FROM log_lines WHERE regexp_matches(line, '[0-9]{2}-[A-Za-z]{3} [0-9]{2}:[0-9]{2} \S+ JobId [0-9]+: '))
SELECT line_id, r.logged_at, r.daemon, CAST(r.job_id AS BIGINT) AS job_id,
       CASE WHEN starts_with(r.message, 'Fatal error:') THEN 'fatal'
            WHEN starts_with(r.message, 'Error:') THEN 'error' ELSE 'info' END AS severity,
       CASE WHEN starts_with(r.message, 'Start Backup JobId ') THEN nullif(regexp_extract(r.message, 'Job=(\S*)', 1), '') END AS job_name,
       r.message
FROM m
"""

ZEEK_CONN_LOGS_SQL = r"""
WITH f AS (SELECT line_id, string_split(line, chr(9)) AS f FROM log_lines WHERE path = '/opt/zeek/logs/current/conn.log'),
     v AS (SELECT line_id, len(f) AS n,
                  list_transform(f, lambda x: CASE WHEN x = '-' THEN NULL ELSE x END) AS g FROM f)
SELECT line_id,
       make_timestamp(floor(TRY_CAST(g[1] AS DECIMAL(38,9)) * 1000000)::BIGINT) AS ts,
       g[2] AS uid, g[3] AS orig_h, TRY_CAST(g[4] AS INTEGER) AS orig_p, g[5] AS resp_h, TRY_CAST(g[6] AS INTEGER) AS resp_p,
       g[7] AS proto, g[8] AS service, TRY_CAST(g[9] AS DOUBLE) AS duration, TRY_CAST(g[10] AS BIGINT) AS orig_bytes,
       TRY_CAST(g[11] AS BIGINT) AS resp_bytes, g[12] AS conn_state
FROM v
WHERE n >= 12
  AND list_bool_and(list_transform([g[1], g[4], g[6], g[9], g[10], g[11]],
        lambda x: x IS NULL OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""


# --- named layouts for any text column -----------------------------------------------------

APACHE_ERROR = (
    r"\[(?<timestamp>[^\]]+)\] \[(?:(?<module>[^:\]]+):)?(?<loglevel>[^\]]+)\]"
    r"(?: \[pid (?<pid>[0-9]+)(?::tid (?<tid>[0-9]+))?\])?(?: \[client (?<client>[^\]]+)\])? (?<message>.*)"
)
HAPROXY_TCP = (
    r"haproxy\[[0-9]+\]: (?<client_ip>\S+):(?<client_port>[0-9]+) \[(?<accept_time>[^\]]+)\] (?<frontend>\S+) "
    r"(?<backend>[^/\s]+)/(?<server>\S+) (?<queue_ms>-?[0-9]+)/(?<connect_ms>-?[0-9]+)/\+?(?<total_ms>-?[0-9]+) "
    r"\+?(?<bytes>[0-9]+) (?<termination>\S+) (?<actconn>[0-9]+)/(?<feconn>[0-9]+)/(?<beconn>[0-9]+)/(?<srv_conn>[0-9]+)/\+?(?<retries>[0-9]+) "
    r"(?<srv_queue>[0-9]+)/(?<backend_queue>[0-9]+)(?:\s|\z)"
)
S3_ACCESS = (
    r'(?<!\S)(?<owner>\S++) (?<bucket>\S+) \[(?<time>[^\]]+)\] (?<remote_ip>\S+) (?<requester>\S+) (?<request_id>\S+) '
    r'(?<operation>\S+) (?<key>\S+) "(?<request>[^"]*)" (?<status>\S+) (?<error_code>\S+) (?<bytes_sent>\S+) '
    r'(?<object_size>\S+) (?<total_time>\S+) (?<turnaround_time>\S+) "(?<referrer>[^"]*)" "(?<agent>[^"]*)"'
)
CLOUDFRONT = (
    r"(?<date>[0-9]{4}-[0-9]{2}-[0-9]{2})\t(?<time>[0-9]{2}:[0-9]{2}:[0-9]{2})\t(?<edge_location>[^\t]*)\t(?<bytes>[^\t]*)\t"
    r"(?<client_ip>[^\t]*)\t(?<method>[^\t]*)\t(?<host>[^\t]*)\t(?<uri_stem>[^\t]*)\t(?<status>[^\t]*)\t(?<referrer>[^\t]*)\t"
    r"(?<agent>[^\t]*)\t(?<uri_query>[^\t]*)"
)
CRON_COMMAND = BSD_SYSLOG.replace("(?<message>.*)", r"\((?<cron_user>[^)]+)\) CMD \((?<command>.*)\)")
PAM_SESSION = (
    r"pam_unix\((?<service>[^:)]+):session\): session (?<action>opened|closed) for user (?<pam_user>\S+?)(?: by (?<by>.*))?\z"
)

# Layout name -> pattern, for parse_format.
LAYOUTS = {
    "app": APP_LAYOUT,
    "apache_common": COMMON,
    "apache_combined": COMBINED,
    "apache_access": ACCESS_LAYOUT,
    "apache_error": APACHE_ERROR,
    "bsd_syslog": BSD_SYSLOG,
    "rfc5424": RFC5424,
    "cron": CRON_COMMAND,
    "pam_session": PAM_SESSION,
    "java_stack_frame": STACK_FRAME,
    "tomcat": TOMCAT,
    "ruby_logger": RUBY_LOGGER,
    "postgresql": POSTGRES,
    "redis": REDIS,
    "mongodb": MONGODB,
    "iptables": r"IN=(?<in_iface>\S*) OUT=(?<out_iface>\S*)(?: MAC=(?<mac>\S*))? SRC=(?<src>\S+) DST=(?<dst>\S+)",
    "cisco_asa": ASA,
    "junos_create": JUNOS_CREATE,
    "junos_close": JUNOS_CLOSE,
    "junos_deny": JUNOS_DENY,
    "bind_query": BIND_QUERY,
    "haproxy_http": HAPROXY,
    "haproxy_tcp": HAPROXY_TCP,
    "elb": ELB,
    "s3_access": S3_ACCESS,
    "cloudfront": CLOUDFRONT,
    "squid": SQUID,
    "exim_arrival": EXIM_ARRIVAL,
    "nagios_service_alert": NAGIOS_ALERT,
    "bacula": BACULA,
}


def parse_format(df: DataFrame, column: str, layout: str, keep=(), keep_empty: bool = False) -> DataFrame:
    """Parse ``column`` with a named layout: one row per matching line, one text column per field."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; known: {', '.join(sorted(LAYOUTS))}")
    return lp.parse_lines(df, column, LAYOUTS[layout], keep=keep, keep_empty=keep_empty)

WEB_ACCESS_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line,
    '(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "((?:[^"\\]|\\.)*)" (\S+) (\S+)(?: ("(?:[^"\\]|\\.)*") ("(?:[^"\\]|\\.)*"))?',
    ['client', 'ident', 'usr', 'time', 'request', 'status', 'bytes', 'referrer', 'agent']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "((?:[^"\\]|\\.)*)" (\S+) (\S+)'))
SELECT line_id, r.client, nullif(r.ident, '-') AS ident, nullif(r.usr, '-') AS "user",
       strptime(r.time, '%d/%b/%Y:%H:%M:%S %z') AS requested_at,
       CASE WHEN regexp_full_match(r.request, '(\w+) (\S+) HTTP/(\S+)') THEN regexp_extract(r.request, '^(\w+) ', 1) END AS method,
       CASE WHEN regexp_full_match(r.request, '(\w+) (\S+) HTTP/(\S+)') THEN regexp_extract(r.request, '^\w+ (\S+) HTTP/', 1) END AS url,
       CASE WHEN regexp_full_match(r.request, '(\w+) (\S+) HTTP/(\S+)') THEN regexp_extract(r.request, ' HTTP/(\S+)$', 1) END AS http_version,
       CASE WHEN NOT regexp_full_match(r.request, '(\w+) (\S+) HTTP/(\S+)') THEN r.request END AS raw_request,
       CAST(r.status AS INTEGER) AS status, CAST(nullif(r.bytes, '-') AS BIGINT) AS bytes,
       nullif(CASE WHEN length(r.referrer) >= 2 THEN r.referrer[2:-2] END, '-') AS referrer,
       nullif(CASE WHEN length(r.agent) >= 2 THEN r.agent[2:-2] END, '-') AS agent
FROM m
"""

SYSLOG_OPTIONAL_PID_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line,
    '(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} (\S+) ([\x21-\x39\x3b-\x5a\x5c\x5e-\x7e]+)(?:\[([0-9]+)\])?: (.*)',
    ['syslog_host', 'program', 'pid', 'message']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} (\S+) ([\x21-\x39\x3b-\x5a\x5c\x5e-\x7e]+)(?:\[([0-9]+)\])?: '))
SELECT line_id, r.syslog_host, r.program, r.pid, r.message FROM m
"""

JAVA_STACK_FRAMES_SQL = r"""
WITH m AS (
  SELECT line_id, host, line_no, regexp_extract(line,
    '\s*at ((?:[\pL_$][\pL\pN_$]*\.)*[\pL_$][\pL\pN_$]*)\.([\pL_$][\pL\pN_$]*)\(([^:)]*)(?::([0-9]+))?\)',
    ['class_name', 'method', 'file', 'line_number']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '\s*at ((?:[\pL_$][\pL\pN_$]*\.)*[\pL_$][\pL\pN_$]*)\.([\pL_$][\pL\pN_$]*)\(([^:)]*)(?::([0-9]+))?\)'))
SELECT DISTINCT line_id, host, line_no, r.class_name, r.method, r.file,
       CAST(nullif(r.line_number, '') AS INTEGER) AS line_number
FROM m
"""

SQUID_ACCESS_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line,
    '([0-9]+\.[0-9]+) +([0-9]+) +(\S+) +([^/\s]+)/([0-9]+) +([0-9]+) +(\S+) +(\S+) +(\S+) +([^/\s]+)/(\S+) +(\S+)',
    ['epoch', 'elapsed_ms', 'client', 'result_code', 'status', 'bytes', 'method', 'url', 'usr', 'hierarchy', 'peer', 'content_type']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '([0-9]+\.[0-9]+) +([0-9]+) +(\S+) +([^/\s]+)/([0-9]+) +([0-9]+) +(\S+) +(\S+) +(\S+) +([^/\s]+)/(\S+) +(\S+)'))
SELECT line_id, make_timestamp(floor(CAST(r.epoch AS DECIMAL(38,9)) * 1000000)::BIGINT) AS logged_at,
       CAST(r.elapsed_ms AS INTEGER) AS elapsed_ms, r.client, r.result_code, CAST(r.status AS INTEGER) AS status,
       CAST(r.bytes AS BIGINT) AS bytes, r.method, r.url, nullif(r.usr, '-') AS "user", r.hierarchy,
       nullif(r.peer, '-') AS peer, nullif(r.content_type, '-') AS content_type, contains(r.result_code, 'HIT') AS cache_hit
FROM m
"""

HTTP_STATUS_BY_HOST_SQL = r"""
WITH m AS (
  SELECT DISTINCT line_id, host, regexp_extract(line,
    '(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "((?:[^"\\]|\\.)*)" (\S+) (\S+)',
    ['client', 'ident', 'usr', 'time', 'request', 'status', 'bytes']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "((?:[^"\\]|\\.)*)" (\S+) (\S+)'))
SELECT host, CAST(r.status AS INTEGER) AS status, count(*)::BIGINT AS requests,
       coalesce(sum(CAST(nullif(r.bytes, '-') AS BIGINT)), 0)::BIGINT AS bytes, count(DISTINCT r.client)::BIGINT AS clients
FROM m GROUP BY host, CAST(r.status AS INTEGER)
"""

_JSON_STRING_SQL = r"""'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'"""
_UNQUOTED_SQL = f"CASE WHEN regexp_full_match(line, {_JSON_STRING_SQL}) THEN json_extract_string(line, '$') ELSE line END"
_LEVEL_SQL = "|".join(f"{w}|{w.capitalize()}|{w.upper()}" for w in sorted(LEVEL_WORDS, key=len, reverse=True))
_APP_SQL = (
    r"([0-9]{2}(?:[0-9]{2})?-(?:0?[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01]|[1-9])[T ]"
    r"(?:2[0-3]|[01]?[0-9]):?[0-5][0-9](?::(?:[0-5]?[0-9]|60)(?:[.,][0-9]+)?)?(?:Z|[+-](?:2[0-3]|[01]?[0-9]):?[0-5][0-9])?) "
    "(" + _LEVEL_SQL + r") ([^\r\n\x{85}\x{2028}\x{2029}]*)"
)

UNQUOTE_LOG_LINES_SQL = f"SELECT line_id, host, path, line_no, {_UNQUOTED_SQL} AS text FROM log_lines"

LOG_LEVEL_COUNTS_BY_HOST_SQL = f"""
WITH u AS (SELECT line_id, host, {_UNQUOTED_SQL} AS t FROM log_lines WHERE path = '/var/log/app/orders.log'),
m AS (SELECT line_id, host, regexp_extract(t, '{_APP_SQL}', ['logdate', 'loglevel', 'message']) AS r
      FROM u WHERE regexp_matches(t, '{_APP_SQL}'))
SELECT host, r.loglevel, count(DISTINCT line_id)::BIGINT AS lines, min(r.logdate) AS first_logdate,
       max(r.logdate) AS last_logdate
FROM m GROUP BY host, r.loglevel
"""

APP_LOG_RECORDS_SQL = f"""
WITH u AS (SELECT line_id, {_UNQUOTED_SQL} AS t FROM log_lines WHERE path = '/var/log/app/orders.log')
SELECT line_id, r.logdate, r.loglevel, nullif(r.message, '') AS message
FROM (SELECT line_id, regexp_extract(t, '{_APP_SQL}', ['logdate', 'loglevel', 'message']) AS r
      FROM u WHERE regexp_matches(t, '{_APP_SQL}'))
"""

DATABASE_LOGS_SQL = r"""
WITH p AS (
  SELECT line_id, line,
         regexp_matches(line, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} UTC \[[0-9]+\] [^@\s]+@\S+ [A-Z]+:  ') AS pg,
         regexp_matches(line, '[0-9]+:[A-Za-z] [0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3} [.*#-] ') AS rd
  FROM log_lines),
m AS (
  SELECT line_id, 'postgresql' AS engine,
         regexp_extract(line, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) UTC \[([0-9]+)\] ([^@\s]+)@(\S+) ([A-Z]+):  (.*)',
                        ['t', 'pid', 'u', 'd', 'level', 'message']) AS r
  FROM p WHERE pg
  UNION ALL
  SELECT line_id, 'redis',
         regexp_extract(line, '([0-9]+):[A-Za-z] ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([.*#-]) (.*)',
                        ['pid', 't', 'level', 'message'])::STRUCT(t VARCHAR, pid VARCHAR, u VARCHAR, d VARCHAR, level VARCHAR, message VARCHAR)
  FROM p WHERE rd AND NOT pg)
SELECT line_id, engine,
       CASE WHEN engine = 'postgresql' THEN strptime(r.t, '%Y-%m-%d %H:%M:%S.%g') ELSE strptime(r.t, '%d %b %Y %H:%M:%S.%g') END AS logged_at,
       CAST(r.pid AS INTEGER) AS pid, r.level, r.u AS db_user, r.d AS db_name,
       CASE WHEN starts_with(r.message, 'duration: ') THEN TRY_CAST(nullif(regexp_extract(r.message, '^duration: ([0-9]+(?:\.[0-9]+)?) ms', 1), '') AS DOUBLE) END AS duration_ms,
       r.message
FROM m
"""

DNS_QUERY_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line,
    '([0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) client (?:@0x[0-9a-fA-F]+ )?([^\s#]+)#([0-9]+)(?: \([^)]*\))?: query: (\S+) IN (\S+) (\S+) \(([^)]*)\)',
    ['t', 'client', 'port', 'qname', 'qtype', 'flags', 'server']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '([0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) client (?:@0x[0-9a-fA-F]+ )?([^\s#]+)#([0-9]+)(?: \([^)]*\))?: query: (\S+) IN (\S+) (\S+) \(([^)]*)\)'))
SELECT line_id, strptime(r.t, '%d-%b-%Y %H:%M:%S.%g') AS logged_at, r.client, CAST(r.port AS INTEGER) AS client_port,
       r.qname, r.qtype, r.flags, r.server, starts_with(r.flags, '+') AS recursion_desired
FROM m
"""

TOMCAT_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line,
    '([0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([A-Z]+) \[([^\]]*)\] ((?:[\pL_$][\pL\pN_$]*\.)*[\pL_$][\pL\pN_$]*) (.*)',
    ['t', 'level', 'thread', 'logger', 'message']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '([0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}) ([A-Z]+) \[([^\]]*)\] ((?:[\pL_$][\pL\pN_$]*\.)*[\pL_$][\pL\pN_$]*) (.*)'))
SELECT line_id, strptime(r.t, '%d-%b-%Y %H:%M:%S.%g') AS logged_at, r.level, r.thread,
       nullif(regexp_extract(r.logger, '^(.*)\.[^.]*$', 1), '') AS class_name,
       regexp_extract(r.logger, '([^.]*)$', 1) AS method, r.message,
       TRY_CAST(nullif(regexp_extract(r.message, '\[([0-9]+)\] (?:milliseconds|ms)', 1), '') AS BIGINT) AS duration_ms
FROM m
"""

ASA_EVENTS_SQL = r"""
WITH m AS (
  SELECT line_id, host, regexp_extract(line, '%ASA-([0-9])-([0-9]{6}): (.*)', ['sev', 'id', 'message']) AS r
  FROM log_lines WHERE regexp_matches(line, '%ASA-([0-9])-([0-9]{6}): '))
SELECT line_id, host, CAST(r.sev AS INTEGER) AS severity, r.id AS message_id, r.message,
       CASE WHEN r.id IN ('302013', '302014') THEN nullif(regexp_extract(r.message, '^(\S+)', 1), '') END AS action,
       CASE WHEN r.id IN ('302013', '302014') THEN nullif(regexp_extract(r.message, '(\S+) connection', 1), '') END AS protocol,
       CASE WHEN r.id IN ('302013', '302014') THEN TRY_CAST(nullif(regexp_extract(r.message, 'connection ([0-9]+)', 1), '') AS BIGINT) END AS conn_id,
       CASE WHEN r.id IN ('302013', '302014') THEN nullif(regexp_extract(r.message, 'for [^:\s]+:([^/\s]+)/([0-9]+)', 1), '') END AS src_ip,
       CASE WHEN r.id IN ('302013', '302014') THEN TRY_CAST(nullif(regexp_extract(r.message, 'for [^:\s]+:([^/\s]+)/([0-9]+)', 2), '') AS INTEGER) END AS src_port,
       CASE WHEN r.id IN ('302013', '302014') THEN nullif(regexp_extract(r.message, 'to [^:\s]+:([^/\s]+)/([0-9]+)', 1), '') END AS dst_ip,
       CASE WHEN r.id IN ('302013', '302014') THEN TRY_CAST(nullif(regexp_extract(r.message, 'to [^:\s]+:([^/\s]+)/([0-9]+)', 2), '') AS INTEGER) END AS dst_port
FROM m
"""

MERGED_CAPTURE_PARSE_SQL = r"""
WITH m AS (
  SELECT line_id, nullif(regexp_extract(line, 'ORD-[0-9A-F]{8}'), '') AS order_ref,
         nullif(regexp_extract(line, 'u-[0-9]{7}'), '') AS customer,
         nullif(regexp_extract(line, 'total=([0-9]+\.[0-9]{2})', 1), '') AS amount
  FROM log_lines WHERE path = '/var/log/app/orders.log')
SELECT * FROM m WHERE order_ref IS NOT NULL OR customer IS NOT NULL OR amount IS NOT NULL
"""

CUSTOM_TOKEN_PARSE_SQL = r"""
SELECT line_id, r.order_ref, r.customer, CAST(r.amount AS DOUBLE) AS amount, r.currency
FROM (SELECT line_id, regexp_extract(line,
        'order (ORD-[0-9A-F]{8}) accepted for (u-[0-9]{7}) total=([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)) ([A-Za-z]+)',
        ['order_ref', 'customer', 'amount', 'currency']) AS r
      FROM log_lines WHERE path = '/var/log/app/orders.log'
        AND regexp_matches(line, 'order (ORD-[0-9A-F]{8}) accepted for (u-[0-9]{7}) total=([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)) ([A-Za-z]+)'))
"""

ACCESS_REQUEST_COLUMN_SQL = r"""
SELECT line_id,
       CASE WHEN regexp_matches(line, '"(\w+) (\S+?)(?: HTTP/([0-9.]+))?"')
            THEN {'method': regexp_extract(line, '"(\w+) (\S+?)(?: HTTP/([0-9.]+))?"', 1),
                  'url': regexp_extract(line, '"(\w+) (\S+?)(?: HTTP/([0-9.]+))?"', 2),
                  'http_version': nullif(regexp_extract(line, '"(\w+) (\S+?)(?: HTTP/([0-9.]+))?"', 3), '')} END AS request
FROM log_lines
"""

MONGODB_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line,
    '([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}) ([FEWID]) ([A-Z-]+) +\[([^\]]*)\] (.*)',
    ['t', 'severity', 'component', 'context', 'message']) AS r
  FROM log_lines
  WHERE regexp_matches(line, '([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}) ([FEWID]) ([A-Z-]+) +\[([^\]]*)\] '))
SELECT line_id, strptime(r.t, '%Y-%m-%dT%H:%M:%S.%g%z') AS logged_at, r.severity, r.component, r.context,
       regexp_extract(r.message, '^[^\r\n]*') AS message,
       TRY_CAST(nullif(regexp_extract(regexp_extract(r.message, '^[^\r\n]*'), '([0-9]+)ms$', 1), '') AS BIGINT) AS duration_ms
FROM m
"""

JUNOS_FLOW_SESSIONS_SQL = r"""
WITH c AS (
  SELECT line_id, host, 'create' AS event, NULL AS reason, regexp_extract(line,
    'RT_FLOW_SESSION_CREATE: session created ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([^/\s]+)/([0-9]+)->\S+ \S+ \S+ ([0-9]+) (\S+) (\S+) (\S+) ([0-9]+)',
    ['src_ip', 'src_port', 'dst_ip', 'dst_port', 'service', 'nat_src_ip', 'nat_src_port', 'protocol', 'policy', 'from_zone', 'to_zone', 'session_id']) AS r
  FROM log_lines WHERE regexp_matches(line, 'RT_FLOW_SESSION_CREATE: session created ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([^/\s]+)/([0-9]+)->\S+ \S+ \S+ ([0-9]+) (\S+) (\S+) (\S+) ([0-9]+)')),
cl AS (
  SELECT line_id, host, 'close' AS event,
         regexp_extract(line, 'RT_FLOW_SESSION_CLOSE: session closed (.+?): ([^/\s]+)/([0-9]+)->', 1) AS reason,
         regexp_extract(line,
    'RT_FLOW_SESSION_CLOSE: session closed .+?: ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([^/\s]+)/([0-9]+)->\S+ \S+ \S+ ([0-9]+) (\S+) (\S+) (\S+) ([0-9]+)',
    ['src_ip', 'src_port', 'dst_ip', 'dst_port', 'service', 'nat_src_ip', 'nat_src_port', 'protocol', 'policy', 'from_zone', 'to_zone', 'session_id']) AS r
  FROM log_lines WHERE regexp_matches(line, 'RT_FLOW_SESSION_CLOSE: session closed .+?: ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([^/\s]+)/([0-9]+)->\S+ \S+ \S+ ([0-9]+) (\S+) (\S+) (\S+) ([0-9]+)')
    AND NOT regexp_matches(line, 'RT_FLOW_SESSION_CREATE: session created ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([^/\s]+)/([0-9]+)->\S+ \S+ \S+ ([0-9]+) (\S+) (\S+) (\S+) ([0-9]+)')),
d AS (
  SELECT line_id, host, 'deny' AS event, NULL AS reason, regexp_extract(line,
    'RT_FLOW_SESSION_DENY: session denied ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([0-9]+)\([0-9]+\) (\S+) (\S+) (\S+)',
    ['src_ip', 'src_port', 'dst_ip', 'dst_port', 'service', 'protocol', 'policy', 'from_zone', 'to_zone']) AS r
  FROM log_lines WHERE regexp_matches(line, 'RT_FLOW_SESSION_DENY: session denied ([^/\s]+)/([0-9]+)->([^/\s]+)/([0-9]+) (\S+) ([0-9]+)\([0-9]+\) (\S+) (\S+) (\S+)')
    AND NOT regexp_matches(line, 'RT_FLOW_SESSION_(CREATE: session created|CLOSE: session closed) '))
SELECT line_id, host, event, reason, r.src_ip, CAST(r.src_port AS INTEGER) AS src_port, r.dst_ip,
       CAST(r.dst_port AS INTEGER) AS dst_port, r.service, r.nat_src_ip, CAST(r.nat_src_port AS INTEGER) AS nat_src_port,
       CAST(r.protocol AS INTEGER) AS protocol, r.policy, r.from_zone, r.to_zone, CAST(r.session_id AS BIGINT) AS session_id
FROM (SELECT * FROM c UNION ALL BY NAME SELECT * FROM cl UNION ALL BY NAME SELECT * FROM d)
"""

MAIL_AND_ALERT_LOGS_SQL = r"""
WITH e AS (
  SELECT line_id, regexp_extract(line, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) <= (\S+)([^\r\n]*)',
                                 ['t', 'exim_id', 'sender', 'rest']) AS r
  FROM log_lines WHERE regexp_matches(line, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) <= (\S+)')),
n AS (
  SELECT line_id, regexp_extract(line, '\[([0-9]+)\] SERVICE ALERT: ([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);([^\r\n]*)',
                                 ['epoch', 'alert_host', 'service', 'state', 'state_type', 'attempt', 'output']) AS r
  FROM log_lines WHERE regexp_matches(line, '\[([0-9]+)\] SERVICE ALERT: ([^;]*);([^;]*);([^;]*);([^;]*);([^;]*);')
    AND NOT regexp_matches(line, '([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) <= (\S+)'))
SELECT line_id, 'exim_arrival' AS kind, strptime(r.t, '%Y-%m-%d %H:%M:%S') AS logged_at, r.exim_id, r.sender,
       nullif(regexp_extract(r.rest, '(?:^| )H=(\S*)', 1), '') AS relay_host,
       nullif(regexp_extract(r.rest, '(?:^| )P=(\S*)', 1), '') AS protocol,
       TRY_CAST(nullif(regexp_extract(r.rest, '(?:^| )S=(\S*)', 1), '') AS BIGINT) AS size,
       nullif(regexp_extract(r.rest, '(?:^| )id=(\S*)', 1), '') AS header_id,
       NULL AS alert_host, NULL AS service, NULL AS state, NULL AS state_type, NULL::INTEGER AS attempt, NULL AS output
FROM e
UNION ALL
SELECT line_id, 'nagios_service_alert', make_timestamp(CAST(r.epoch AS BIGINT) * 1000000), NULL, NULL, NULL, NULL, NULL, NULL,
       nullif(r.alert_host, ''), nullif(r.service, ''), nullif(r.state, ''), nullif(r.state_type, ''),
       TRY_CAST(r.attempt AS INTEGER), r.output
FROM n
"""

FIREWALL_LOGS_SQL = r"""
WITH m AS (
  SELECT line_id, host, string_split('IN=' || regexp_extract(line, 'IN=(.*)', 1), ' ') AS t
  FROM log_lines WHERE regexp_matches(line, 'IN=.* OUT=') AND regexp_matches(line, 'IN=.* SRC=')),
v AS (
  SELECT line_id, host, t,
         list_filter(t, lambda x: starts_with(x, 'IN='))[1][4:] AS in_iface,
         list_filter(t, lambda x: starts_with(x, 'OUT='))[1][5:] AS out_iface,
         list_filter(t, lambda x: starts_with(x, 'MAC='))[1][5:] AS mac,
         list_filter(t, lambda x: starts_with(x, 'SRC='))[1][5:] AS src,
         list_filter(t, lambda x: starts_with(x, 'DST='))[1][5:] AS dst,
         list_filter(t, lambda x: starts_with(x, 'LEN='))[1][5:] AS len,
         list_filter(t, lambda x: starts_with(x, 'TTL='))[1][5:] AS ttl,
         list_filter(t, lambda x: starts_with(x, 'PROTO='))[1][7:] AS proto,
         list_filter(t, lambda x: starts_with(x, 'SPT='))[1][5:] AS spt,
         list_filter(t, lambda x: starts_with(x, 'DPT='))[1][5:] AS dpt
  FROM m)
SELECT line_id, host, in_iface, nullif(out_iface, '') AS out_iface, mac, src, dst, TRY_CAST(len AS INTEGER) AS len,
       TRY_CAST(ttl AS INTEGER) AS ttl, proto, TRY_CAST(spt AS INTEGER) AS spt, TRY_CAST(dpt AS INTEGER) AS dpt,
       list_contains(t, 'SYN') AS syn
FROM v
"""

EXTRACT_LOG_TOKENS_SQL = r"""
SELECT line_id,
  nullif(regexp_extract(line, '(?:^|[^0-9])((?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]))(?:[^0-9]|$)', 1), '') AS ipv4,
  nullif(regexp_extract(line, '(?:^|[^A-Za-z0-9._%+-])([A-Za-z0-9._%+-]+@[A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9][A-Za-z0-9-]*)*)', 1), '') AS email,
  nullif(regexp_extract(line, '[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}'), '') AS mac,
  nullif(regexp_extract(line, '(?:^|[^A-Za-z0-9_])(""" + _LEVEL_SQL + r""")(?:[^A-Za-z0-9_]|$)', 1), '') AS level
FROM log_lines
"""


def log_shipping_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per host and source file: what the shipper delivered, before any parsing.

    Lines, redelivered copies (lines beyond the first of each line_id), empty
    lines, whole-line JSON strings, lines with control bytes or trailing
    carriage returns, and the first and last arrival time.  Copies are
    counted with one distinct-count aggregation, combined map-side.
    """
    src = log_lines(spark, sf_dir)
    return src.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_id")).alias("redelivered"),
        F.count_if(F.col("line") == "").alias("empty"),
        F.count_if(F.col("line").rlike(JSON_STRING_LINE)).alias("json_strings"),
        F.count_if(F.col("line").rlike(r"[\x00-\x08\x0b\x0c\x0e-\x1f]")).alias("control_bytes"),
        F.count_if(F.col("line").endswith("\r")).alias("trailing_cr"),
        F.min("shipped_at").alias("first_shipped"),
        F.max("shipped_at").alias("last_shipped"),
    )

_BSD_SQL = (r"((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) "
            r"([\x21-\x39\x3b-\x5a\x5c\x5e-\x7e]+)(?:\[([0-9]+)\])?: ([^\r\n\x{85}\x{2028}\x{2029}]*)")
_RFC_SQL = (r"<([0-9]{1,3})>([0-9]{1,2}) (\S+) (\S+) (\S+) (\S+) (\S+) "
            r'(-|(?:\[(?:[^\]"\\]|\\.|"(?:[^"\\]|\\.)*")*\])+) ([^\r\n\x{85}\x{2028}\x{2029}]*)')

SYSLOG_RECORDS_SQL = f"""
SELECT line_id, 'bsd' AS format, NULL::INTEGER AS priority, NULL::INTEGER AS version, r.t AS logged_at, r.h AS syslog_host,
       r.p AS program, nullif(r.pid, '') AS pid, NULL AS msgid, NULL AS structured_data, r.m AS message
FROM (SELECT line_id, regexp_extract(line, '{_BSD_SQL}', ['t', 'h', 'p', 'pid', 'm']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_BSD_SQL}'))
UNION ALL
SELECT line_id, 'rfc5424', CAST(r.pri AS INTEGER), CAST(r.ver AS INTEGER), r.t, r.h, r.app, nullif(r.proc, '-'),
       nullif(r.msgid, '-'), nullif(r.sd, '-'), r.m
FROM (SELECT line_id, regexp_extract(line, '{_RFC_SQL}', ['pri', 'ver', 't', 'h', 'app', 'proc', 'msgid', 'sd', 'm']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_RFC_SQL}') AND NOT regexp_matches(line, '{_BSD_SQL}'))
"""

_RUBY_SQL = (r"([A-Z]), \[([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+) #([0-9]+)\] +"
             r"([A-Za-z]+) -- (.*?): ([^\r\n\x{85}\x{2028}\x{2029}]*)")

RUBY_RAILS_LOGS_SQL = f"""
WITH m AS (
  SELECT line_id, regexp_extract(line, '{_RUBY_SQL}', ['sev', 't', 'pid', 'level', 'prog', 'message']) AS r
  FROM log_lines WHERE regexp_matches(line, '{_RUBY_SQL}')),
b AS (
  SELECT line_id, r, nullif(regexp_extract(r.message, '^\\[([^\\]]*)\\] ', 1), '') AS request_id,
         regexp_replace(r.message, '^\\[[^\\]]*\\] ', '') AS body FROM m),
c AS (
  SELECT *, regexp_matches(body, '^Started (\\S+) "([^"]*)" for (\\S+) at ') AS st,
            regexp_matches(body, '^Processing by ([^#\\s]+)#(\\S+) as (\\S+)') AS pr,
            regexp_matches(body, '^Completed ([0-9]+) (?:.*? )?in ([0-9]+)ms') AS co FROM b)
SELECT line_id, CAST(r.t || 'Z' AS TIMESTAMPTZ) AS logged_at, CAST(r.pid AS INTEGER) AS pid, r.level,
       nullif(r.prog, '') AS progname, request_id, r.message,
       CASE WHEN st THEN 'started' WHEN pr THEN 'processing' WHEN co THEN 'completed' END AS event,
       CASE WHEN st THEN regexp_extract(body, '^Started (\\S+) "([^"]*)" for (\\S+) at ', 1) END AS method,
       CASE WHEN st THEN regexp_extract(body, '^Started (\\S+) "([^"]*)" for (\\S+) at ', 2) END AS path,
       CASE WHEN st THEN regexp_extract(body, '^Started (\\S+) "([^"]*)" for (\\S+) at ', 3) END AS client,
       CASE WHEN pr THEN regexp_extract(body, '^Processing by ([^#\\s]+)#(\\S+) as (\\S+)', 1) END AS controller,
       CASE WHEN pr THEN regexp_extract(body, '^Processing by ([^#\\s]+)#(\\S+) as (\\S+)', 2) END AS action,
       CASE WHEN pr THEN regexp_extract(body, '^Processing by ([^#\\s]+)#(\\S+) as (\\S+)', 3) END AS format,
       CASE WHEN co THEN TRY_CAST(regexp_extract(body, '^Completed ([0-9]+) (?:.*? )?in ([0-9]+)ms', 1) AS INTEGER) END AS status,
       CASE WHEN co THEN TRY_CAST(regexp_extract(body, '^Completed ([0-9]+) (?:.*? )?in ([0-9]+)ms', 2) AS INTEGER) END AS duration_ms
FROM c
"""

LOG_STREAM_PARSE_SQL = f"""
WITH u AS (SELECT line_id, host, shipped_at, {_UNQUOTED_SQL} AS t FROM log_lines)
SELECT line_id, host, shipped_at,
       CASE WHEN regexp_matches(t, '{_APP_SQL}') THEN regexp_extract(t, '{_APP_SQL}', 1) END AS logdate,
       CASE WHEN regexp_matches(t, '{_APP_SQL}') THEN regexp_extract(t, '{_APP_SQL}', 2) END AS loglevel,
       CASE WHEN regexp_matches(t, '{_APP_SQL}') THEN nullif(regexp_extract(t, '{_APP_SQL}', 3), '') END AS message
FROM u
"""

_COMMON_SQL = r'(\S+) (\S+) (\S+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" (\S+) (\S+)'
_COMBINED_SQL = _COMMON_SQL + r' "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)"'

MULTI_FORMAT_LOG_PARSE_SQL = f"""
SELECT line_id, 'combined' AS format, r.c AS client, r.i AS ident, r.u AS "user", r.t AS http_time, r.q AS request,
       r.s AS status, r.b AS bytes, r.rf AS referrer, r.a AS agent, NULL AS logdate, NULL AS loglevel, NULL AS message
FROM (SELECT line_id, regexp_extract(line, '{_COMBINED_SQL}', ['c', 'i', 'u', 't', 'q', 's', 'b', 'rf', 'a']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_COMBINED_SQL}'))
UNION ALL
SELECT line_id, 'common', r.c, r.i, r.u, r.t, r.q, r.s, r.b, NULL, NULL, NULL, NULL, NULL
FROM (SELECT line_id, regexp_extract(line, '{_COMMON_SQL}', ['c', 'i', 'u', 't', 'q', 's', 'b']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_COMMON_SQL}') AND NOT regexp_matches(line, '{_COMBINED_SQL}'))
UNION ALL
SELECT line_id, 'app', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, r.d, r.l, nullif(r.m, '')
FROM (SELECT line_id, regexp_extract(line, '{_APP_SQL}', ['d', 'l', 'm']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_APP_SQL}')
        AND NOT regexp_matches(line, '{_COMMON_SQL}'))
"""

LOG_SHIPPING_CENSUS_SQL = r"""
SELECT host, path, count(*)::BIGINT AS lines, (count(*) - count(DISTINCT line_id))::BIGINT AS redelivered,
       count(*) FILTER (WHERE line = '')::BIGINT AS empty,
       count(*) FILTER (WHERE regexp_full_match(line, '"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'))::BIGINT AS json_strings,
       count(*) FILTER (WHERE regexp_matches(line, '[\x00-\x08\x0b\x0c\x0e-\x1f]'))::BIGINT AS control_bytes,
       count(*) FILTER (WHERE ends_with(line, chr(13)))::BIGINT AS trailing_cr,
       min(shipped_at) AS first_shipped, max(shipped_at) AS last_shipped
FROM log_lines GROUP BY host, path
"""

_HAPROXY_SQL = (
    r"haproxy\[[0-9]+\]: (\S+):([0-9]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})\] "
    r"(\S+) ([^/\s]+)/(\S+) [^/\s]+/[^/\s]+/[^/\s]+/[^/\s]+/\+?(-?[0-9]+) (-?[0-9]+) \+?([0-9]+) \S+ \S+ (\S+) \S+ \S+ " + '"([^"]*)"'
)
_ELB_SQL = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z) (\S+) (\S+):([0-9]+) (\S+) \S+ \S+ \S+ (\S+) (\S+) \S+ (\S+) "
    + '"([^"]*)" "[^"]*" \\S+ \\S+'
)

LOAD_BALANCER_LOGS_SQL = f"""
SELECT line_id, 'haproxy' AS source, strptime(r.t, '%d/%b/%Y:%H:%M:%S.%g') AS logged_at, r.ip AS client_ip,
       CAST(r.port AS INTEGER) AS client_port, TRY_CAST(r.status AS INTEGER) AS status, TRY_CAST(r.bytes AS BIGINT) AS bytes,
       r.req AS request, r.fe AS frontend, r.be AS backend, r.srv AS server, TRY_CAST(r.tt AS INTEGER) AS total_ms,
       r.term AS termination, NULL AS lb_name, NULL AS backend_addr, NULL::INTEGER AS backend_status
FROM (SELECT line_id, regexp_extract(line, '{_HAPROXY_SQL}', ['ip', 'port', 't', 'fe', 'be', 'srv', 'tt', 'status', 'bytes', 'term', 'req']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_HAPROXY_SQL}'))
UNION ALL
SELECT line_id, 'elb', CAST(r.t AS TIMESTAMPTZ), r.ip, CAST(r.port AS INTEGER), TRY_CAST(r.status AS INTEGER), TRY_CAST(r.bytes AS BIGINT),
       r.req, NULL, NULL, NULL, NULL, NULL, r.lb, nullif(r.ba, '-'), TRY_CAST(r.bs AS INTEGER)
FROM (SELECT line_id, regexp_extract(line, '{_ELB_SQL}', ['t', 'lb', 'ip', 'port', 'ba', 'status', 'bs', 'bytes', 'req']) AS r
      FROM log_lines WHERE regexp_matches(line, '{_ELB_SQL}') AND NOT regexp_matches(line, '{_HAPROXY_SQL}'))
"""


# Field order of Zeek (formerly Bro) tab-separated logs, leading fields of each log type.
ZEEK_LOG_FIELDS = {
    "conn": ["ts", "uid", "orig_h", "orig_p", "resp_h", "resp_p", "proto", "service", "duration",
             "orig_bytes", "resp_bytes", "conn_state"],
    "dns": ["ts", "uid", "orig_h", "orig_p", "resp_h", "resp_p", "proto", "trans_id", "rtt", "query",
            "qclass", "qclass_name", "qtype", "qtype_name", "rcode", "rcode_name", "AA", "TC", "RD", "RA", "Z",
            "answers", "TTLs", "rejected"],
    "http": ["ts", "uid", "orig_h", "orig_p", "resp_h", "resp_p", "trans_depth", "method", "host", "uri",
             "referrer", "version", "user_agent", "origin", "request_body_len", "response_body_len",
             "status_code", "status_msg"],
}


def zeek_records(df: DataFrame, column: str, log: str, keep=()) -> DataFrame:
    """Split Zeek/Bro tab-separated lines into named text columns ('-' and '(empty)' become null).

    Comment lines (starting with '#') and lines with fewer fields than the
    log type's leading fields give no row; extra trailing fields are ignored.
    """
    names = ZEEK_LOG_FIELDS[log]
    parts = F.split(F.col(column), "\t", -1)
    cols = [F.when(~F.get(parts, i).isin("-", "(empty)"), F.get(parts, i)).alias(n) for i, n in enumerate(names)]
    return df.where(~F.col(column).startswith("#") & (F.size(parts) >= len(names))).select(*keep, *cols)

ERROR_EVENTS_WITH_TRACES_SQL = f"""
WITH u AS (SELECT DISTINCT line_id, host, line_no, line FROM log_lines WHERE path = '/var/log/app/orders.log'),
t AS (SELECT *, {_UNQUOTED_SQL} AS txt FROM u),
p AS (SELECT host, line_no, line, regexp_matches(txt, '{_APP_SQL}') AS is_head,
             CASE WHEN regexp_matches(txt, '{_APP_SQL}') THEN regexp_extract(txt, '{_APP_SQL}', ['logdate', 'loglevel', 'message']) END AS cap
      FROM t),
o AS (SELECT *, last_value(CASE WHEN is_head THEN line_no END IGNORE NULLS)
                  OVER (PARTITION BY host ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
      FROM p),
h AS (SELECT host, line_no, cap FROM o WHERE is_head AND cap.loglevel IN ('ERROR', 'FATAL'))
SELECT h.host, h.line_no, h.cap.logdate AS logdate, h.cap.loglevel AS loglevel, nullif(h.cap.message, '') AS message,
       string_agg(o.line, chr(10) ORDER BY o.line_no) FILTER (WHERE NOT o.is_head) AS trace,
       count(*) FILTER (WHERE NOT o.is_head)::INTEGER AS trace_lines
FROM h JOIN o ON o.host = h.host AND o.owner = h.line_no
GROUP BY h.host, h.line_no, h.cap
"""
