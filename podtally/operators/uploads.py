"""Process log files uploaded by hosts: resolve their keys, validate them and extract events.

An upload is either a row with ``upload_id``, ``source_id``, ``file_format`` and ``body``, or the
rows for the parts of a listed file. ``mappings`` is either one dictionary for all uploads, or a
table of ``mappings`` per ``source_id``.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    getbit,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from podtally.functions.addresses import resolve_salt
from podtally.functions.log_text import LOG_FIELDS
from podtally.functions.text import trimmed
from podtally.operators.cleaning import (
    FAULT_CONDITIONS,
    anonymise,
    validate_requests,
    decode_fault_bits,
    is_rejected,
)
from podtally.operators.datacenters import DatacenterList
from podtally.operators.joins import Lookup, join_lookup, join_skewed
from podtally.operators.log_records import list_cells, list_keys, split_records
from podtally.schemas import EVENT_FIELDS, RANGE_FIELDS, TEXT_FIELDS
from podtally.sources.scratch import stage_to_parquet, create_work_folder
from podtally.sources.tables import write_table

Mappings = Mapping[str, str] | DataFrame | None

_MAPPINGS_TYPE = "array<struct<raw_key: string, target_field: string>>"
_VALIDATION_COLUMNS = (
    *("upload_id", "source_id", "record_no", "listed"),
    *("syntax_fault", "problem", "missing_bits", "fault_bits"),
)
_EXPECTED_VALUES = {
    "ip": "text that is not empty",
    "timestamp": "a time like 2024-02-05T07:00:00Z",
    **dict.fromkeys(TEXT_FIELDS, "text"),
    **dict.fromkeys(RANGE_FIELDS, "empty or a whole number within 32 bits"),
}


@dataclass(frozen=True)
class ParsedUploads:
    """Uploads that have been parsed once, with their raw IP addresses already encoded."""

    records: DataFrame
    verdicts: DataFrame

    def events(self, excluded_uploads: DataFrame | None = None) -> DataFrame:
        """Return the events of the accepted uploads.

        ``excluded_uploads`` defaults to :meth:`refused`. Invalid records are always excluded.
        """
        valid_records = self.records.filter(
            "record_no IS NOT NULL AND NOT listed AND fault_bits = 0"
        )
        return join_skewed(
            valid_records.select("upload_id", "source_id", "record_no", *EVENT_FIELDS),
            (self.refused() if excluded_uploads is None else excluded_uploads).select(
                "upload_id"
            ),
            ["upload_id"],
            "left_anti",
        )

    def refused(self) -> DataFrame:
        """Return the validation results of rejected (malformed or invalid) uploads."""
        return self.verdicts.filter("status <> 'accepted'")


def resolve_keys(uploads: DataFrame, mappings: Mappings) -> DataFrame:
    """Return each source's keys, their target fields, and how many well-formed files have them."""
    keys = list_keys(_with_mappings(uploads, mappings), keep=["source_id"])
    return keys.groupBy(keys.columns).agg(count("*").alias("uploads"))


def list_upload_cells(uploads: DataFrame) -> DataFrame:
    """Return each upload's values by key, with the key's target field when no mappings apply."""
    return list_cells(_with_mappings(uploads, None), keep=["upload_id", "source_id"])


def explain_uploads(
    uploads: DataFrame, mappings: Mappings, datacenters: DatacenterList
) -> DataFrame:
    """Validate raw uploads and return their errors, as described in :func:`list_faults`."""
    return list_faults(
        _validate_records(_with_mappings(uploads, mappings), datacenters, ())
    )


def list_faults(records: DataFrame) -> DataFrame:
    """Return every error that causes an upload to be rejected, with a ``reason`` and ``message``.

    File-level errors suppress record-level errors, and syntax errors suppress value errors. The
    output never includes content from the file itself.
    """
    rejected = records.filter(isnotnull("record_no") & is_rejected()).select(
        *_VALIDATION_COLUMNS
    )
    severity = expr("int(syntax_fault IS NOT NULL) + int(record_no = 0)")
    rejected = stage_to_parquet(rejected.withColumn("gravity", severity), "faults")
    max_severity = rejected.groupBy("upload_id").agg(F.max("gravity").alias("gravity"))
    faults = when(
        isnotnull("syntax_fault"),
        array(_fault_struct("", col("syntax_fault"), col("problem"))),
    ).otherwise(
        array_compact(
            array(
                *[_field_fault_struct(*fault) for fault in enumerate(FAULT_CONDITIONS)]
            )
        )
    )
    return (
        join_skewed(rejected, max_severity, ["upload_id", "gravity"], "left_semi")
        .select("upload_id", "record_no", "source_id", inline(faults))
        .select("upload_id", "record_no", "field", "source_id", "reason", "message")
    )


def judge_uploads(
    uploads: DataFrame,
    mappings: Mappings,
    datacenters: DatacenterList,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate each upload and accept or reject it as a whole.

    ``status`` is ``malformed``, ``invalid`` or ``accepted``. Well-formed files also get counts of
    ``records`` and ``listed`` records, and invalid files get the position (``first_invalid``) and
    failing fields (``faults``) of their first invalid record. For a malformed file, ``problem``
    locates the first syntax error.
    """
    return _aggregate_upload_status(
        _validate_records(_with_mappings(uploads, mappings), datacenters, keep), keep
    )


@contextmanager
def screen_uploads(
    uploads: DataFrame,
    mappings: Mappings,
    datacenters: DatacenterList,
    salt: str | None,
    keep: Sequence[str] = (),
) -> Iterator[ParsedUploads]:
    """Validate uploads like :func:`judge_uploads`, and stage their records for a ``with`` block.

    If no salt is given, each upload gets its own, derived from a secret that is never persisted.
    """
    salt_column = resolve_salt(uploads.sparkSession, salt)
    if not salt:
        salt_column = concat_ws("|", salt_column, "upload_id")
    validated = _validate_records(_with_mappings(uploads, mappings), datacenters, keep)
    with create_work_folder(uploads.sparkSession, "records") as work_folder:
        records = write_table(
            anonymise(validated, salt_column, *_VALIDATION_COLUMNS, *keep),
            work_folder.path,
        )
        yield ParsedUploads(records, _aggregate_upload_status(records, keep))


def _with_mappings(uploads: DataFrame, mappings: Mappings) -> DataFrame:
    if isinstance(mappings, DataFrame):
        source_mappings = Lookup.of_table(mappings.select("source_id", "mappings"))
        return join_lookup(uploads, source_mappings, ["source_id"], "left")
    entries = [struct(lit(key), lit(field)) for key, field in (mappings or {}).items()]
    return uploads.withColumn("mappings", array(*entries).cast(_MAPPINGS_TYPE))


def _validate_records(
    uploads: DataFrame, datacenters: DatacenterList, keep: Sequence[str]
) -> DataFrame:
    records = split_records(uploads, ["upload_id", "source_id", *keep])
    requests = records.withColumns({name: trimmed(col(name)) for name in TEXT_FIELDS})
    return validate_requests(requests, datacenters)


def _aggregate_upload_status(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    invalid_record_no = when(is_rejected(), col("record_no"))
    is_well_formed = count("syntax_fault") == 0
    is_invalid = is_well_formed & F.min(invalid_record_no).isNotNull()
    status = (
        when(~is_well_formed, "malformed")
        .when(is_invalid, "invalid")
        .otherwise("accepted")
    )
    return records.groupBy("upload_id", "source_id", *keep).agg(
        status.alias("status"),
        when(is_well_formed, count("record_no")).alias("records"),
        when(is_well_formed, count_if("listed")).alias("listed"),
        when(is_well_formed, F.min(invalid_record_no)).alias("first_invalid"),
        when(
            is_invalid, decode_fault_bits(min_by("fault_bits", invalid_record_no))
        ).alias("faults"),
        min_by("problem", when(isnotnull("problem"), col("record_no"))).alias(
            "problem"
        ),
    )


def _fault_struct(field: str, reason: Column | str, message: Column | str) -> Column:
    values = {"field": field, "reason": reason, "message": message}
    return struct(*[lit(value).alias(name) for name, value in values.items()])


def _field_fault_struct(bit: int, fault: str) -> Column:
    if fault == "extra_cells":
        fault_details = _fault_struct(
            "", fault, "The record has more cells than the header."
        )
    else:
        fields = ("ip", "encoded_ip") if fault == "ip" else (fault,)
        mask = sum(1 << LOG_FIELDS.index(field) for field in fields)
        missing = _fault_struct(
            fault, "missing", f"No key maps to {' or '.join(fields)}."
        )
        bad_value = _fault_struct(
            fault, "bad_value", f"The {fault} must be {_EXPECTED_VALUES[fault]}."
        )
        fault_details = when(
            col("missing_bits").bitwiseAND(mask) == mask, missing
        ).otherwise(bad_value)
    return when(getbit("fault_bits", lit(bit)) == 1, fault_details)
