"""The request log: de-duplication, validation and typed change batches.

The service logs every write request it receives as (request_id, route,
sent_at, received_at, body).  Delivery is at least once, so copies of a
request (equal in every column) may appear again later; one row per
request_id is kept.  Bodies are JSON objects, parsed once into Spark's
VARIANT type, which keeps "field absent", "field is JSON null" and "field
has the wrong JSON type" apart without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Routes the service accepts and the body fields each one requires.
ROUTE_FIELDS: dict[str, list[str]] = {
    "save_trip": ["username", "addresses", "km"],
    "set_status": ["username", "status"],
    "delete_user": ["id"],
    "add_vehicle": ["matricule", "type"],
    "add_user": ["username", "email", "role", "vehicle_type"],
    "add_driver_task": ["idtask", "id_driver", "task", "date", "matricule"],
    "add_mecano_task": ["id_mecano", "tasks", "date", "model", "matricule", "task_type"],
    "approve_driver_task": ["task_id"],
    "approve_mecano_task": ["task_id"],
    "submit_task": ["username", "task"],
    "confirm_task": ["task", "matricule", "task_type"],
    "register_token": ["kind", "username", "token"],
    "notify": ["kind", "recipient", "title", "message", "sender"],
    "upsert_qr": ["table", "matricule", "qrcode"],
    "repair_report": ["vehicle_id", "username", "issue_description", "work_description", "signature"],
}

# Body fields that must be JSON integers, per route.
INTEGER_FIELDS: dict[str, list[str]] = {
    "delete_user": ["id"],
    "add_driver_task": ["id_driver"],
    "add_mecano_task": ["id_mecano"],
    "approve_mecano_task": ["task_id"],
}
# notify's recipient is an account id for these kinds (a username otherwise).
RECIPIENT_ID_KINDS = ["driver", "mecano"]
# Body fields that must be real 'yyyy-MM-dd' dates, per route.
DATE_FIELDS: dict[str, list[str]] = {
    "add_driver_task": ["date"],
    "add_mecano_task": ["date"],
}
# Body fields that must be decimal numbers written with digits and at most one '.'.
DECIMAL_FIELDS: dict[str, list[str]] = {
    "save_trip": ["km"],
}

DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

OK = "ok"
UNKNOWN_ROUTE = "unknown_route"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

BODY = "_body"
END_OF_BODY = "end of request body"


def parsed_body(body: Column) -> Column:
    """A request body as VARIANT, NULL unless the text is one JSON value and nothing else.

    The parser stops after the first value it reads.  So the body is parsed as
    the first of two array elements; text after it would displace the second.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == END_OF_BODY) & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(pair, "$[0]", "variant"))


def field(name: str) -> Column:
    """The body field ``name`` as VARIANT: SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(F.col(BODY), f"$.{name}", "variant")


def text_field(name: str) -> Column:
    """The body field as text (NULL when absent or JSON null)."""
    return F.try_variant_get(F.col(BODY), f"$.{name}", "string")


def integer_field(name: str) -> Column:
    """The body field as BIGINT (NULL when absent, null or not an integer)."""
    return F.try_variant_get(F.col(BODY), f"$.{name}", "bigint")


def _is_integer(name: str) -> Column:
    return F.schema_of_variant(field(name)) == F.lit("BIGINT")


def _is_date(name: str) -> Column:
    value = text_field(name)
    is_string = F.schema_of_variant(field(name)) == F.lit("STRING")
    return is_string & value.rlike(DATE_PATTERN) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()


def _decimal_text(name: str) -> Column:
    value = field(name)
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), text_field(name)).otherwise(F.to_json(value))


def _is_decimal(name: str) -> Column:
    return F.coalesce(_decimal_text(name).rlike(DECIMAL_PATTERN), F.lit(False))


def _per_route(checks: dict[str, Column]) -> Column:
    """A boolean column choosing the check of the row's route (false for other routes).

    One flat CASE with a branch per route, which stays small to analyse and
    to compile however many routes there are.
    """
    out = None
    for route, check in checks.items():
        branch = F.col("route") == F.lit(route)
        out = F.when(branch, check) if out is None else out.when(branch, check)
    return F.lit(False) if out is None else out.otherwise(F.lit(False))


def _any(columns: list[Column]) -> Column:
    out = F.lit(False)
    for col in columns:
        out = out | col
    return out


def verdict_column(routes: list[str] | None = None) -> Column:
    """The first failing check of a request, or ``ok``.  Needs the parsed ``_body`` column.

    With ``routes`` only those routes' field checks are built (for rows
    already filtered to them), which keeps the expression small.
    """
    wanted = set(routes) if routes is not None else set(ROUTE_FIELDS)
    missing = _per_route({route: _any([field(f).isNull() for f in fields]) for route, fields in ROUTE_FIELDS.items() if route in wanted})
    bad: dict[str, list[Column]] = {}
    for route, fields in INTEGER_FIELDS.items():
        bad.setdefault(route, []).extend(~_is_integer(f) for f in fields)
    for route, fields in DATE_FIELDS.items():
        bad.setdefault(route, []).extend(~_is_date(f) for f in fields)
    for route, fields in DECIMAL_FIELDS.items():
        bad.setdefault(route, []).extend(~_is_decimal(f) for f in fields)
    recipient_needs_id = text_field("kind").isin(RECIPIENT_ID_KINDS)
    bad.setdefault("notify", []).append(F.coalesce(recipient_needs_id, F.lit(False)) & ~_is_integer("recipient"))
    bad_value = _per_route({route: _any(cols) for route, cols in bad.items() if route in wanted})
    is_object = F.coalesce(F.schema_of_variant(F.col(BODY)).startswith("OBJECT"), F.lit(False))
    return (
        F.when(~F.col("route").isin(list(ROUTE_FIELDS)), F.lit(UNKNOWN_ROUTE))
        .when(~is_object, F.lit(BAD_JSON))
        .when(missing, F.lit(MISSING_FIELD))
        .when(bad_value, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )


def distinct_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request_id, with the body parsed once into ``_body``.

    Redelivered copies are equal in every column, so any copy stands.  The
    body is parsed below the de-duplication on purpose: filters on the
    parsed fields cannot be pushed below that aggregate, so the optimizer
    never substitutes the parse into each field check (which would parse
    every body once per check).
    """
    parsed = api_requests.withColumn(BODY, parsed_body(F.col("body")))
    return parsed.dropDuplicates(["request_id"])


def with_verdict(requests: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """Add the ``verdict`` column to requests that carry the parsed ``_body``.

    ``routes``: the routes the rows are known to be limited to, if any.
    """
    return requests.withColumn("verdict", verdict_column(routes))


def request_log_validation(api_requests: DataFrame) -> DataFrame:
    """One verdict per logged request: ``ok`` or the first reason to quarantine it."""
    checked = with_verdict(distinct_requests(api_requests))
    return checked.select("request_id", "route", "received_at", "verdict")


def quarantined_requests(api_requests: DataFrame) -> DataFrame:
    """Requests that fail validation, whole, with their reason."""
    checked = with_verdict(distinct_requests(api_requests))
    return checked.where(F.col("verdict") != F.lit(OK)).drop(BODY)


def accepted_changes(api_requests: DataFrame, routes: list[str]) -> DataFrame:
    """Valid requests of ``routes``, one per request_id, with the parsed body and the request's day.

    The route filter is applied before de-duplication and parsing, so it
    reaches the Parquet scan and only the routes' rows are parsed.
    """
    wanted = api_requests.where(F.col("route").isin(routes))
    checked = with_verdict(distinct_requests(wanted), routes)
    return checked.where(F.col("verdict") == F.lit(OK)).select(
        "request_id", "route", "received_at", F.to_date("received_at").alias("day"), BODY
    )


def change_batch(api_requests: DataFrame, route: str, columns: dict[str, Column]) -> DataFrame:
    """Typed change rows of one route: request_id, received_at, day and the named body values."""
    changes = accepted_changes(api_requests, [route])
    return changes.select("request_id", "received_at", "day", *[col.alias(name) for name, col in columns.items()])


# Reference SQL (DuckDB, over views named after the operational tables) for the
# verdict of each request; tests compare the operator with it.
REQUEST_LOG_VALIDATION_SQL = r"""
WITH req AS (SELECT DISTINCT request_id, route, received_at, body FROM api_requests),
parsed AS (SELECT *, try_cast(body AS JSON) AS j FROM req),
typed AS (
  SELECT *, json_type(j) AS jt,
    CASE route
      WHEN 'save_trip' THEN ['username', 'addresses', 'km']
      WHEN 'set_status' THEN ['username', 'status']
      WHEN 'delete_user' THEN ['id']
      WHEN 'add_vehicle' THEN ['matricule', 'type']
      WHEN 'add_user' THEN ['username', 'email', 'role', 'vehicle_type']
      WHEN 'add_driver_task' THEN ['idtask', 'id_driver', 'task', 'date', 'matricule']
      WHEN 'add_mecano_task' THEN ['id_mecano', 'tasks', 'date', 'model', 'matricule', 'task_type']
      WHEN 'approve_driver_task' THEN ['task_id']
      WHEN 'approve_mecano_task' THEN ['task_id']
      WHEN 'submit_task' THEN ['username', 'task']
      WHEN 'confirm_task' THEN ['task', 'matricule', 'task_type']
      WHEN 'register_token' THEN ['kind', 'username', 'token']
      WHEN 'notify' THEN ['kind', 'recipient', 'title', 'message', 'sender']
      WHEN 'upsert_qr' THEN ['table', 'matricule', 'qrcode']
      WHEN 'repair_report' THEN ['vehicle_id', 'username', 'issue_description', 'work_description', 'signature']
    END AS required
  FROM parsed
),
checked AS (
  SELECT *,
    list_bool_or(list_transform(required, lambda f: json_type(j, '$.' || f) IS NULL)) AS missing,
    CASE route
      WHEN 'delete_user' THEN json_type(j, '$.id') NOT IN ('BIGINT', 'UBIGINT')
      WHEN 'add_driver_task' THEN json_type(j, '$.id_driver') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(j, '$.date') <> 'VARCHAR' OR NOT regexp_matches(j->>'date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           OR try_strptime(j->>'date', '%Y-%m-%d') IS NULL
      WHEN 'add_mecano_task' THEN json_type(j, '$.id_mecano') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(j, '$.date') <> 'VARCHAR' OR NOT regexp_matches(j->>'date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           OR try_strptime(j->>'date', '%Y-%m-%d') IS NULL
      WHEN 'approve_mecano_task' THEN json_type(j, '$.task_id') NOT IN ('BIGINT', 'UBIGINT')
      WHEN 'save_trip' THEN coalesce(NOT regexp_matches(
           CASE WHEN json_type(j, '$.km') = 'VARCHAR' THEN j->>'km' ELSE CAST(j->'km' AS VARCHAR) END,
           '^([0-9]+(\.[0-9]*)?|\.[0-9]+)$'), true)
      WHEN 'notify' THEN coalesce(j->>'kind' IN ('driver', 'mecano'), false)
           AND json_type(j, '$.recipient') NOT IN ('BIGINT', 'UBIGINT')
      ELSE false
    END AS bad
  FROM typed
)
SELECT request_id, route, received_at,
  CASE WHEN required IS NULL THEN 'unknown_route'
       WHEN j IS NULL OR jt <> 'OBJECT' THEN 'bad_json'
       WHEN missing THEN 'missing_field'
       WHEN bad THEN 'bad_value'
       ELSE 'ok' END AS verdict
FROM checked
"""
