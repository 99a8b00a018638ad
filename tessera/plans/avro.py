"""Avro jobs: bare datums in message values, container files with schema
evolution, JSON export, and the delimited user-text payloads they start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.avro import (
    USER_BASIC,
    USER_V1,
    USER_V2,
    check_resolvable,
    decode_values,
    from_avro_binary,
    resolve,
    schema_for_struct,
    to_avro_binary,
)
from tessera.functions.codecs import format_fields, json_object, parse_fields
from tessera.session import load_table, run_dir
from tessera.sources.files import read_avro, read_text_lines, write_avro, write_text_lines
from tessera.sources.messages import distinct_messages, utf8_text, write_topic_batch

USER_FIELDS = [("name", "string"), ("id", "bigint"), ("age", "int")]


def parse_user_text(messages: DataFrame) -> DataFrame:
    """``name, id, age`` by position from ``name,id,age`` payloads; null values give no row."""
    text = utf8_text("value")
    rows = messages.filter(F.col("value").isNotNull())
    return rows.select("*", *parse_fields(text, ",", USER_FIELDS))


def user_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user rows from the delimited text topic, one per message."""
    msgs = distinct_messages(load_table(spark, data_dir, "user_text_messages"), ["value"])
    return parse_user_text(msgs).select("partition", "offset", "name", "id", "age")


def user_text_fit_reasons(parsed: DataFrame) -> F.Column:
    """Why a parsed user message does not fit {name, id, age}; empty when it fits."""
    return F.array_compact(
        F.array(
            F.when(F.col("value").isNull(), F.lit("null_value")),
            F.when(F.col("value").isNotNull() & F.col("id").isNull(), F.lit("bad_id")),
            F.when(F.col("value").isNotNull() & F.col("age").isNull(), F.lit("bad_age")),
        )
    )


def user_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited user messages that do not fit the basic schema, with the reasons."""
    msgs = distinct_messages(load_table(spark, data_dir, "user_text_messages"), ["value"])
    parsed = msgs.select("partition", "offset", "value", *parse_fields(utf8_text("value"), ",", USER_FIELDS))
    checked = parsed.withColumn("reasons", user_text_fit_reasons(parsed))
    return checked.filter(F.size("reasons") > 0).select(
        "partition", "offset", utf8_text("value").alias("value_text"), "reasons"
    )


def avro_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the Avro user topic whose value is not one valid v1 datum, with the fault."""
    msgs = distinct_messages(load_table(spark, data_dir, "user_avro_messages"), ["value"])
    return decode_values(msgs, USER_V1).filter(F.col("error").isNotNull()).select("partition", "offset", "value", "error")


def user_payloads(users: DataFrame) -> DataFrame:
    """``name, id, age, payload`` with payload ``name,id,age``."""
    return users.select("name", "id", "age", format_fields(["name", "id", "age"], ",").alias("payload"))


def user_profiles_to_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited payloads for every user row, published as message values."""
    out = run_dir(spark, "user-text-topic")
    rows = user_payloads(load_table(spark, data_dir, "user_profiles"))
    write_topic_batch(rows.select(F.col("payload").alias("value")), out, "users-text")
    return rows


def _non_null(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok), df.filter(~ok)


def user_profile_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, value``: each user as a bare datum of the basic schema; rows with nulls set aside."""
    work = run_dir(spark, "user-avro-encode")
    users = load_table(spark, data_dir, "user_profiles")
    fits, rejected = _non_null(users, ["name", "id", "age"])
    rejected.write.parquet(f"{work}/rejected")
    return fits.select("id", to_avro_binary(F.struct("name", "id", "age"), USER_BASIC).alias("value"))


def avro_struct_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode name, id, age under a schema derived from the columns, decode, flatten."""
    users = load_table(spark, data_dir, "user_profiles").select("name", "id", "age")
    schema = schema_for_struct(users.schema, "User")
    encoded = users.select(to_avro_binary(F.struct("name", "id", "age"), schema).alias("value"))
    decoded = encoded.select(from_avro_binary(F.col("value"), schema).alias("d"))
    return decoded.select("d.datum.name", "d.datum.id", "d.datum.age")


def decode_topic(messages: DataFrame, writer: dict, store: str, reader: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): each message's value decoded as one datum of ``writer``.

    Every message is decoded once and written to the new folder ``store``, from
    which both results are read. With a ``reader`` schema the datum is resolved
    to it by field name. The quarantine keeps the envelope and the fault of every
    undecodable value.
    """
    if reader is not None:
        check_resolvable(writer, reader)
    decoded = decode_values(messages, writer).withColumn("valid", F.col("error").isNull())
    decoded.write.partitionBy("valid").parquet(store)
    stored = messages.sparkSession.read.schema(decoded.schema).parquet(store)
    datum = F.col("datum") if reader is None else resolve(F.col("datum"), writer, reader)
    rows = stored.filter("valid").select(*messages.columns, datum.alias("datum")).select(*messages.columns, "datum.*")
    return rows, stored.filter("NOT valid").select(*messages.columns, "error")


def avro_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro messages written with v1, read under v2; invalid values are quarantined.

    The rows are decoded when they are read, so only the quarantine is stored.
    """
    check_resolvable(USER_V1, USER_V2)
    msgs = distinct_messages(load_table(spark, data_dir, "user_avro_messages"))
    decoded = decode_values(msgs, USER_V1)
    decoded.filter(F.col("error").isNotNull()).select(*msgs.columns, "error").write.parquet(f"{run_dir(spark, 'avro-upgrade')}/quarantine")
    users = decoded.filter(F.col("error").isNull()).select("partition", "offset", resolve(F.col("datum"), USER_V1, USER_V2).alias("user"))
    return users.select("partition", "offset", "user.name", "user.uuid", "user.id", "user.age", "user.user_address")


V1_COLUMNS = ["name", "id", "age", "user_address.city", "user_address.pin"]


def _v1_rows(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = F.col("user_address").isNotNull()
    for c in V1_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    shaped = users.select(
        "name", "id", "age", F.struct("user_address.city", "user_address.pin").alias("user_address")
    )
    return shaped.filter(ok), users.filter(~ok)


def write_v1_files(spark: SparkSession, data_dir: str, work: str) -> str:
    """Write every user row that fits v1 as Avro container files; set the rest aside."""
    fits, rejected = _v1_rows(load_table(spark, data_dir, "user_profiles"))
    rejected.write.parquet(f"{work}/rejected")
    write_avro(fits, f"{work}/v1", USER_V1)
    return f"{work}/v1"


def avro_file_write_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write v1 container files, read them back under v1 and pick fields by name."""
    path = write_v1_files(spark, data_dir, run_dir(spark, "avro-files"))
    return read_avro(spark, path, USER_V1).select("name", "id", "age", "user_address.city", "user_address.pin")


def avro_file_read_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write v1 container files, read them under the smaller basic schema."""
    path = write_v1_files(spark, data_dir, run_dir(spark, "avro-projection"))
    return read_avro(spark, path, USER_BASIC).select("name", "id", "age")


def avro_file_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate v1 container files to v2: read under v2 (defaults filled), rewrite under v2."""
    work = run_dir(spark, "avro-file-upgrade")
    path = write_v1_files(spark, data_dir, work)
    check_resolvable(USER_V1, USER_V2)
    write_avro(read_avro(spark, path, USER_V2), f"{work}/v2", USER_V2)
    return read_avro(spark, f"{work}/v2", USER_V2).select("name", "uuid", "id", "age", "user_address")


def avro_schema_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write users under v2 (only uuid may be null), read them under v1."""
    work = run_dir(spark, "avro-downgrade")
    users = load_table(spark, data_dir, "user_profiles")
    required = ["name", "id", "age", "user_address", "user_address.city", "user_address.house_no", "user_address.pin"]
    fits, rejected = _non_null(users, required)
    rejected.write.parquet(f"{work}/rejected")
    write_avro(fits.select("name", "uuid", "id", "age", "user_address"), f"{work}/v2", USER_V2)
    return read_avro(spark, f"{work}/v2", USER_V1).select("name", "id", "age", "user_address")


def user_json(users: DataFrame) -> DataFrame:
    """``json``: each user as one JSON object in v1 field order."""
    body = json_object(
        [
            ("name", "name", "string"),
            ("id", "id", "number"),
            ("age", "age", "number"),
            ("user_address", None, [("city", "user_address.city", "string"), ("pin", "user_address.pin", "number")]),
        ]
    )
    return users.select(body.alias("json"))


def avro_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 user records as JSON lines written to text files; rows with nulls are set aside."""
    work = run_dir(spark, "avro-json")
    fits, rejected = _v1_rows(load_table(spark, data_dir, "user_profiles"))
    rejected.write.parquet(f"{work}/rejected")
    write_text_lines(user_json(fits), f"{work}/json")
    return read_text_lines(spark, f"{work}/json/part-*").select(F.col("value").alias("json"))


_V1_FITS = """
  FROM user_profiles WHERE name IS NOT NULL AND id IS NOT NULL AND age IS NOT NULL AND user_address IS NOT NULL
  AND user_address.city IS NOT NULL AND user_address.pin IS NOT NULL
"""
AVRO_FILE_WRITE_READ_SQL = f"SELECT name, id, age, user_address.city AS city, user_address.pin AS pin {_V1_FITS}"
AVRO_FILE_READ_PROJECTION_SQL = f"SELECT name, id, age {_V1_FITS}"
AVRO_FILE_UPGRADE_SQL = f"""
SELECT name, CAST(NULL AS VARCHAR) AS uuid, id, age,
       {{'city': user_address.city, 'house_no': 0::BIGINT, 'pin': user_address.pin}} AS user_address {_V1_FITS}
"""
AVRO_SCHEMA_DOWNGRADE_SQL = """
SELECT name, id, age, {'city': user_address.city, 'pin': user_address.pin} AS user_address
FROM user_profiles WHERE name IS NOT NULL AND id IS NOT NULL AND age IS NOT NULL AND user_address IS NOT NULL
  AND user_address.city IS NOT NULL AND user_address.house_no IS NOT NULL AND user_address.pin IS NOT NULL
"""
AVRO_STRUCT_ROUNDTRIP_SQL = "SELECT name, id, age FROM user_profiles"
USER_PROFILES_TO_DELIMITED_SQL = """
SELECT name, id, age, concat_ws(',', coalesce(name, ''), coalesce(CAST(id AS VARCHAR), ''),
                                coalesce(CAST(age AS VARCHAR), '')) AS payload
FROM user_profiles
"""

USER_TEXT_QUARANTINE_SQL = """
SELECT partition, "offset", value_text, reasons FROM (
  SELECT partition, "offset", value_text, list_filter([
      CASE WHEN value IS NULL THEN 'null_value' END,
      CASE WHEN value IS NOT NULL AND TRY_CAST(regexp_extract(split_part(value_text, ',', 2),
           '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS BIGINT) IS NULL THEN 'bad_id' END,
      CASE WHEN value IS NOT NULL AND TRY_CAST(regexp_extract(split_part(value_text, ',', 3),
           '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1) AS INTEGER) IS NULL THEN 'bad_age' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT topic, partition, "offset", value, decode(value) AS value_text FROM user_text_messages))
WHERE len(reasons) > 0
"""
