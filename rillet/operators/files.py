"""Files handed to the file-to-topic tool, turned into topic records.

Input is a DataFrame of whole files: ``path``, ``format``, ``topic`` and
``content``.  Each file is one row, so files are spread over tasks and a
file's records are produced by exploding its row; line and record numbers
come from the explode position, with no window over the data.

Formats: ``text`` (one record per stripped line), ``json`` on a path not
ending in ``.json`` and ``avro`` (numbered lines, as JSON objects or bare
Avro binary), ``csv`` (one JSON object per data row) and ``json`` on a
``.json`` path (one record per element of a top-level array).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import avro as A
from rillet.functions import json as J
from rillet.functions.text import split_lines, strip

# CSV field patterns (Java regex).  A quoted field runs to its closing quote
# ("" inside stands for one quote) and keeps any text after it up to the next
# comma; an unquoted field has no line break or comma and does not start
# with a quote.  Possessive quantifiers keep matching linear.
_QUOTED = r'"(?:[^"]++|"")*+"[^,\n]*+'
_UNQUOTED = r'(?:[^,\n"][^,\n]*+)?'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
_RECORD = f"({_FIELD}(?:,{_FIELD})*+)\n"
_FIELD_IN_RECORD = f"((?:{_QUOTED}|{_UNQUOTED})),"


def spread_files(files: DataFrame) -> DataFrame:
    """Spread whole files over the cluster by path.

    Many files can share one storage split, which would leave their
    splitting and parsing to a single task; an explicit partition count
    keeps adaptive execution from packing them back together.
    """
    n = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(n, F.col("path"))


def _is_json_path(path: Column) -> Column:
    return path.endswith(".json")


def line_files(files: DataFrame) -> DataFrame:
    """Files read as lines: text and avro, and json on non-.json paths."""
    return files.where(
        (F.col("format").isin("text", "avro")) | ((F.col("format") == "json") & ~_is_json_path(F.col("path")))
    )


def lines(files: DataFrame, number: str = "line_no") -> DataFrame:
    """One row per line: path, topic, format, 1-based ``number`` and stripped text."""
    return files.select(
        "path", "topic", "format", F.posexplode(split_lines(F.col("content"))).alias("_pos", "_line")
    ).select(
        "path", "topic", "format", (F.col("_pos") + 1).cast("int").alias(number), strip(F.col("_line")).alias("text")
    )


def text_records(files: DataFrame) -> DataFrame:
    return lines(files.where(F.col("format") == "text")).select("path", "line_no", "text")


def numbered_lines(files: DataFrame) -> DataFrame:
    numbered = files.where(
        (F.col("format") == "avro") | ((F.col("format") == "json") & ~_is_json_path(F.col("path")))
    )
    return lines(numbered, "line").select("path", "line", "text")


def avro_record_name(topic: Column) -> Column:
    """Avro record name from a topic name.

    Characters other than Unicode letters, digits, underscore and dot become
    '_'; then '_' is stripped at both ends and '.' at the start; an empty
    name becomes '_' and a name starting with a digit gets a '_' prefix.
    """
    n = F.regexp_replace(topic, r"[^\p{L}\p{N}_.]", "_")
    n = F.regexp_replace(n, r"^_+|_+$", "")
    n = F.regexp_replace(n, r"^\.+", "")
    return F.when(n == "", F.lit("_")).when(n.rlike(r"^\p{Nd}"), F.concat(F.lit("_"), n)).otherwise(n)


def encode_avro(files: DataFrame) -> DataFrame:
    """Numbered lines of avro files as bare Avro {line int, text string}."""
    numbered = lines(files.where(F.col("format") == "avro"), "line")
    return numbered.select(
        "path",
        "line",
        F.concat(A.encode_long("line"), A.encode_string("text")).alias("value"),
        avro_record_name(F.col("topic")).alias("record_name"),
    )


def _csv_records(content: Column) -> Column:
    """Records of a CSV text (line breaks normalised to \\n), empty ones kept."""
    body = F.regexp_replace(content, r"\r\n|\r", "\n")
    body = F.when(body.endswith("\n") | (body == ""), body).otherwise(F.concat(body, F.lit("\n")))
    return F.regexp_extract_all(body, F.lit(_RECORD), 1)


def _csv_fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_IN_RECORD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.regexp_replace(F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)"(.*)$', 1), '""', '"'),
                F.regexp_extract(f, r'(?s)^"((?:[^"]++|"")*+)"(.*)$', 2),
            ),
        ).otherwise(f),
    )


def _covers(content: Column, records: Column) -> Column:
    """True when ``records`` make up the whole CSV text; an unclosed quote leaves a rest."""
    normalised = F.regexp_replace(content, r"\r\n|\r", "\n")
    covered = F.aggregate(records, F.lit(0).cast("bigint"), lambda acc, r: acc + F.length(r) + 1)
    return covered == F.length(normalised) + F.when(normalised.endswith("\n") | (normalised == ""), 0).otherwise(1)


def csv_parsed(files: DataFrame) -> DataFrame:
    """CSV files with their header and an array of non-empty records.

    ``readable`` is false when the records do not cover the whole content
    (an unterminated quote).
    """
    csv = files.where(F.col("format") == "csv").select(
        "path", "topic", "content", _csv_records(F.col("content")).alias("_recs")
    )
    recs = F.filter(F.col("_recs"), lambda r: r != "")
    return csv.select(
        "path",
        "topic",
        _covers(F.col("content"), F.col("_recs")).alias("readable"),
        F.when(F.size(recs) > 0, _csv_fields(F.get(recs, 0))).alias("header"),
        F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0))).alias("_data"),
    )


def csv_records(files: DataFrame) -> DataFrame:
    """One row per data record: path, record_no, fields (header -> text), extra.

    A repeated header name keeps the later field; missing trailing fields
    map to null; fields beyond the header go to ``extra`` in order.  A file
    with an unclosed quote is unreadable and gives no records.
    """
    parsed = csv_parsed(files).where(F.col("readable") & F.col("header").isNotNull())
    h = F.col("header")
    n = F.size(h)
    keep = F.filter(
        F.sequence(F.lit(1), n), lambda i: ~F.array_contains(F.slice(h, i + 1, F.greatest(n - i, F.lit(1))), F.get(h, i - 1)) | (i == n)
    )
    # the names and their places are worked out once per file, before its records are spread over rows
    headed = parsed.select("path", "topic", "header", "_data", keep.alias("_keep"))
    exploded = headed.select("path", "topic", "header", "_keep", F.posexplode("_data").alias("_pos", "_rec")).select(
        "path", "topic", "header", "_keep", (F.col("_pos") + 1).cast("int").alias("record_no"), _csv_fields(F.col("_rec")).alias("_vals")
    )
    names = F.transform("_keep", lambda i: F.get(h, i - 1))
    vals = F.transform("_keep", lambda i: F.get(F.col("_vals"), i - 1))
    extra_n = F.size(F.col("_vals")) - n
    return exploded.select(
        "path",
        "topic",
        "record_no",
        F.map_from_arrays(names, vals).alias("fields"),
        F.when(extra_n > 0, F.slice(F.col("_vals"), n + 1, F.greatest(extra_n, F.lit(1)))).alias("extra"),
    )


def _quoted(x: Column) -> Column:
    """A text as a JSON string literal."""
    wrapped = F.to_json(F.array(x))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def _element_texts(text: Column) -> Column:
    """JSON texts of the elements of a top-level array, null if not one.

    Elements are read as variants; an array the variant reader rejects (an
    object with a repeated key) is read again as strings.  That drops the
    quotes of string elements, so every string of the text first gets a
    leading ``s``, with which no other JSON value begins.
    """
    string = r'((?:[^"\\]|\\.)*+)"'
    as_variant = F.transform(F.from_json(text, "array<variant>"), lambda v: F.coalesce(F.to_json(v), F.lit("null")))
    as_string = F.transform(
        F.from_json(F.regexp_replace(text, f'"{string}', '"s$1"'), "array<string>"),
        lambda x: F.when(x.isNull(), F.lit("null"))
        .when(x.startswith("s"), _quoted(x.substr(F.lit(2), F.length(x))))
        .otherwise(F.regexp_replace(x, f'"s{string}', '"$1"')),
    )
    is_array = J.is_json(text) & text.rlike(r"^[ \t\n\r]*\[")
    return F.when(is_array, F.coalesce(as_variant, as_string))


def json_array_elements(files: DataFrame) -> DataFrame:
    """One row per element of a .json file's top-level array, as JSON text."""
    js = files.where((F.col("format") == "json") & _is_json_path(F.col("path")))
    staged = js.select("path", "topic", _element_texts(F.col("content")).alias("_els"))
    return staged.select("path", "topic", F.posexplode("_els").alias("_pos", "value")).select(
        "path", "topic", (F.col("_pos") + 1).cast("int").alias("position"), "value"
    )


def json_array_length(files: DataFrame) -> Column:
    text = F.col("content")
    is_array = J.is_json(text) & text.rlike(r"^[ \t\n\r]*\[")
    return F.when(is_array, F.json_array_length(text))


def ingest_summary(files: DataFrame) -> DataFrame:
    """Per file: records the tool produces and bytes it reads."""
    fmt, path = F.col("format"), F.col("path")
    line_count = F.size(split_lines(F.col("content")))
    records = _csv_records(F.col("content"))
    csv_count = F.when(_covers(F.col("content"), records), F.size(F.filter(records, lambda r: r != "")) - 1)
    messages = (
        F.when(fmt.isin("text", "avro") | ((fmt == "json") & ~_is_json_path(path)), line_count)
        .when(fmt == "csv", F.greatest(F.coalesce(csv_count, F.lit(0)), F.lit(0)))
        .when((fmt == "json") & _is_json_path(path), json_array_length(files))
    )
    return files.select(
        "path", messages.cast("bigint").alias("messages"), F.octet_length("content").cast("bigint").alias("file_size")
    )


def file_records(files: DataFrame) -> DataFrame:
    """Every file's topic records: path, topic, record_no and binary value."""
    ln = lines(line_files(files), "record_no")
    text_vals = ln.where(F.col("format") == "text").select(
        "path", "topic", "record_no", F.encode("text", "UTF-8").alias("value")
    )
    json_lines = ln.where(F.col("format") == "json").select(
        "path", "topic", "record_no",
        F.encode(F.to_json(F.struct(F.col("record_no").alias("line"), "text")), "UTF-8").alias("value"),
    )
    avro_vals = ln.where(F.col("format") == "avro").select(
        "path", "topic", "record_no", F.concat(A.encode_long("record_no"), A.encode_string("text")).alias("value")
    )
    csv_vals = csv_records(files).select(
        "path", "topic", "record_no", F.encode(F.to_json("fields"), "UTF-8").alias("value")
    )
    arr_vals = json_array_elements(files).select(
        "path", "topic", F.col("position").alias("record_no"), F.encode("value", "UTF-8").alias("value")
    )
    return text_vals.unionByName(json_lines).unionByName(avro_vals).unionByName(csv_vals).unionByName(arr_vals)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose content cannot be read in their format."""
    csv_bad = csv_parsed(files).where(~F.col("readable")).select("path", F.lit("csv").alias("format"))
    js = files.where((F.col("format") == "json") & _is_json_path(F.col("path")))
    json_bad = js.where(json_array_length(js).isNull()).select("path", F.lit("json").alias("format"))
    return csv_bad.unionByName(json_bad)


def topic_offsets(records: DataFrame) -> DataFrame:
    """Dense offsets per topic for records written in (path, record_no) order,
    as one producer sending each file in turn to a single-partition topic."""
    from rillet.operators.positions import dense_positions

    numbered = dense_positions(records, [F.col("topic"), F.col("path"), F.col("record_no")], "_pos")
    firsts = numbered.groupBy("topic").agg(F.min("_pos").alias("_first"))
    return numbered.join(firsts, "topic").select(
        "*", (F.col("_pos") - F.col("_first")).alias("offset")
    ).drop("_pos", "_first")
