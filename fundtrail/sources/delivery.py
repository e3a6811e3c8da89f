"""Readers for raw bulk files: headerless Latin-1 text, named by table and cycle.

A delivery is read as physical lines so that malformed lines can be counted and located rather than
silently skipped. The source is either a folder or an archive table.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundtrail.codes import VALID_CYCLES, validate_cycle
from fundtrail.functions.fields import split_fields
from fundtrail.functions.money import total
from fundtrail.functions.values import (
    AMOUNT_PATTERN,
    YEAR_PATTERN,
    TypeList,
    has_type,
    is_not_blank,
    is_in,
)
from fundtrail.operators.frames import (
    collect_distinct_values,
    create_local_df,
    union_by_name,
    with_column_evaluated_once,
)
from fundtrail.schemas import RAW_FILE_SCHEMAS
from fundtrail.sources import folders
from fundtrail.sources.files import with_contents
from fundtrail.sources.tables import has_table, read_for_parsing, read_table
from fundtrail.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

ENCODING = "ISO-8859-1"

# A cycle file's name is its table's stem followed by the two-digit year, e.g. cands16.txt.
CYCLE_FILE_STEMS = {
    "candidates": "cands",
    "committees": "cmtes",
    "pac_gifts": "pacs",
    "transfers": "pac_other",
    "individual_gifts": "indivs",
}

# Files for 527 organizations are not tied to a cycle.
ORG527_FILES = {
    "org527_committees": "cmtes527.txt",
    "org527_expenditures": "expends527.txt",
    "org527_receipts": "rcpts527.txt",
}

# Maps each non-string field to its required pattern and the error code reported on a mismatch.
_FIELD_VALIDATION_RULES = {
    "cycle_year": (YEAR_PATTERN, "bad_cycle"),
    "amount": (AMOUNT_PATTERN, "bad_amount"),
}


def cycle_file_name(table: str, year: int) -> str:
    return f"{CYCLE_FILE_STEMS[table]}{year % 100:02d}.txt"


def get_line_error(fields: Column, layout: StructType) -> Column:
    """Validate `fields` against the schema `layout` and return the first error code, or null if the line is valid."""
    field_count = F.array_size(fields)
    error = F.when(field_count < len(layout), "too_few_fields").when(
        field_count > len(layout), "too_many_fields"
    )
    for name, (pattern, error_code) in _FIELD_VALIDATION_RULES.items():
        if name in layout.names:
            error = error.when(
                ~F.get(fields, layout.names.index(name)).rlike(pattern), error_code
            )
    return error


def is_valid_line() -> Column:
    return F.col("status") == "good"


def _parse_cycle_from_file_name() -> Column:
    """Expand the file name's two-digit year to the first matching year at or after the earliest cycle."""
    two_digit_year = F.substring("file_name", -len("YY.txt"), 2).try_cast("int")
    return VALID_CYCLES[0] + F.pmod(two_digit_year - VALID_CYCLES[0], 100)


@dataclass(frozen=True)
class Delivery(ABC):
    """A batch of raw files delivered together.

    `cycles` lists the years whose files are recognized. `null_tokens` lists values, such as ``NA``, to read
    as null in addition to empty fields. `bad_lines` holds the number of malformed lines dropped per loaded table.
    """

    spark: SparkSession
    folder: str
    cycles: Sequence[int] = VALID_CYCLES
    null_tokens: Collection[str] = ()
    bad_lines: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not folders.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no folder {self.folder}")

    @abstractmethod
    def lines(self, names: Collection[str] | None = None) -> DataFrame:
        """Read the lines of the files in `names` (default: all) as `file_name`, `line_id`, `raw_bytes` and `line_bytes`.

        `line_id` sorts in file order, by file `split` and then `serial` number. The line terminator is excluded
        from `raw_bytes` but counted in `line_bytes`.
        """

    @abstractmethod
    def present(self, names: Collection[str]) -> set[str]:
        """Return the subset of `names` that exist in the delivery."""

    def listed_files(self) -> list[str]:
        """Return the file names available without reading any lines. This is the only way to find empty files."""
        return []

    def files_of(self, *tables: str) -> dict[str, int | None]:
        """Map each possible file name for `tables` to its cycle."""
        org527_files: dict[str, int | None] = {
            ORG527_FILES[table]: None for table in tables if table in ORG527_FILES
        }
        cycle_tables = (table for table in tables if table in CYCLE_FILE_STEMS)
        return org527_files | {
            cycle_file_name(table, year): year
            for table in cycle_tables
            for year in self.cycles
        }

    def of_cycles(self, years: Sequence[int]) -> Delivery:
        return replace(self, cycles=years)

    def require(self, *tables: str) -> None:
        """Raise FileNotFoundError unless every cycle has a file for each of `tables`."""
        expected_files = self.files_of(*tables)
        if missing := sorted(expected_files.keys() - self.present(expected_files)):
            raise FileNotFoundError(f"{self.folder} lacks {', '.join(missing)}")

    def cycles_with(self, *tables: str) -> list[int]:
        """Return the cycles that have a file for each of `tables`."""
        existing_files = self.present(self.files_of(*tables))
        return [
            year
            for year in self.cycles
            if all(cycle_file_name(table, year) in existing_files for table in tables)
        ]

    def parse(
        self, table: str, *columns: str, layout: StructType | None = None
    ) -> DataFrame:
        """Parse every line in the files for `table` and add a `status` of ``blank``, ``bad`` or ``good``.

        `columns` may include `file_name`, `file_cycle`, `line_id` and schema fields. Schema fields are null unless
        the line is valid.
        """
        layout, fields = layout or RAW_FILE_SCHEMAS[table], F.col("fields")
        tokenized_df = with_column_evaluated_once(
            self._decoded(self.files_of(table)), "fields", self._fields(layout, columns)
        )
        status = (
            F.when(fields.isNull(), "blank")
            .when(get_line_error(fields, layout).isNull(), "good")
            .otherwise("bad")
        )
        typed_cols = {
            column.name: F.when(is_valid_line(), fields[position].cast(column.dataType))
            for position, column in enumerate(layout)
            if column.name in columns
        }
        validated_df = with_column_evaluated_once(tokenized_df, "status", status)
        return validated_df.withColumns(
            {"file_cycle": _parse_cycle_from_file_name(), **typed_cols}
        ).select(*columns, "status")

    @contextmanager
    def good_lines(
        self,
        table: str,
        *columns: str,
        layout: StructType | None = None,
        types: TypeList = None,
    ) -> Iterator[DataFrame]:
        """Yield the valid rows from `parse`, optionally filtered to the given transaction `types`.

        The caller must write the DataFrame inside the ``with`` block. Malformed lines are counted during that
        write and reported on exit.
        """
        observation = Observation()

        # Flag rows before observing them so that an empty type list doesn't let Spark optimize the count away.
        flagged_df = self.parse(table, *columns, layout=layout).withColumn(
            "wanted", is_valid_line() & has_type(types)
        )
        observed_df = flagged_df.observe(
            observation, F.count_if(F.col("status") == "bad").alias("bad_lines")
        )
        yield observed_df.filter("wanted").select(*columns)
        self._report(table, observation.get["bad_lines"])

    def load(
        self,
        table: str,
        *columns: str,
        layout: StructType | None = None,
        types: TypeList = None,
    ) -> DataFrame:
        """Parse the valid lines of `table` once and materialize `columns` for reuse."""
        with self.good_lines(table, *columns, layout=layout, types=types) as valid_df:
            return materialize(valid_df)

    def load_sums(self, table: str, *keys: str) -> DataFrame:
        """Like `load`, but sum `amount` by `keys` during the read so that only the aggregates are materialized."""
        lines = self.parse(table, *keys, "amount")
        materialized = materialize_with_metrics(
            lines.groupBy(*keys, "status").agg(
                total().alias("amount"), F.count("*").alias("lines")
            ),
            bad_lines=F.zeroifnull(
                F.sum(F.when(F.col("status") == "bad", F.col("lines")))
            ),
        )
        self._report(table, materialized.figures["bad_lines"])
        return materialized.rows.filter(is_valid_line()).select(*keys, "amount")

    def _report(self, table: str, bad_line_count: int) -> None:
        self.bad_lines[table] = bad_line_count
        log.info("%s: left out %d bad lines", table, bad_line_count)

    def identify(self, df: DataFrame) -> DataFrame:
        """Add `table_name` and `file_cycle` derived from `file_name`, or null where they don't apply."""
        table_name = F.coalesce(
            *(
                F.when(is_in("file_name", self.files_of(table)), table)
                for table in RAW_FILE_SCHEMAS
            )
        )
        file_cycle = F.when(
            F.col("table_name").isin(*CYCLE_FILE_STEMS), _parse_cycle_from_file_name()
        )
        return df.withColumn("table_name", table_name).withColumn(
            "file_cycle", file_cycle
        )

    def inspect(self, names: Collection[str] | None = None) -> DataFrame:
        """Return all `lines` with `line_text`, `field_count` and `defect` columns added.

        `field_count` is null for blank lines and for files with no known schema.
        """

        def dispatch_by_table(build_expr: Callable[[StructType], Column]) -> Column:
            cases = [
                F.when(F.col("table_name") == table, build_expr(layout))
                for table, layout in RAW_FILE_SCHEMAS.items()
            ]
            return F.coalesce(*cases)

        lines = self._decoded(names)
        return with_column_evaluated_once(
            self.identify(lines), "fields", dispatch_by_table(self._fields)
        ).select(
            *lines.columns,
            F.array_size("fields").alias("field_count"),
            dispatch_by_table(
                lambda layout: get_line_error(F.col("fields"), layout)
            ).alias("defect"),
        )

    def _decoded(self, names: Collection[str] | None) -> DataFrame:
        return self.lines(names).withColumn(
            "line_text", F.decode("raw_bytes", ENCODING)
        )

    def _fields(self, layout: StructType, columns: Collection[str] = ()) -> Column:
        ignored_positions = [
            position
            for position, name in enumerate(layout.names)
            if name not in (*columns, *_FIELD_VALIDATION_RULES)
        ]
        fields = split_fields(F.col("line_text"), len(layout), ignored_positions)
        if self.null_tokens:
            fields = F.transform(
                fields, lambda text: F.when(~text.isin(*self.null_tokens), text)
            )
        return F.when(is_not_blank("line_text"), fields)


class ArchivedDelivery(Delivery):
    """A delivery stored as one row per line in the data folder's `bulk_lines` table."""

    def lines(self, names: Collection[str] | None = None) -> DataFrame:
        lines = read_for_parsing(self.spark, self.folder, "bulk_lines").withColumns(
            {
                "line_id": F.struct(
                    F.lit(0).alias("split"), F.col("line_id").alias("serial")
                ),
                "line_bytes": F.octet_length("raw_bytes") + 1,
            }
        )
        return lines if names is None else lines.filter(is_in("file_name", names))

    def present(self, names: Collection[str]) -> set[str]:
        lines = read_table(self.spark, self.folder, "bulk_lines")
        return set(
            collect_distinct_values(
                lines.filter(is_in("file_name", names)), "file_name"
            )
        )


class FolderDelivery(Delivery):
    """A folder of text files, each read in parallel splits. A file may also be a folder of part files.

    Lines end with LF or CRLF. Any other carriage return is treated as data.
    """

    def lines(self, names: Collection[str] | None = None) -> DataFrame:
        selected_files = (
            set(self.listed_files()) if names is None else self.present(names)
        )
        known_files = selected_files & self.files_of(*RAW_FILE_SCHEMAS).keys()
        hidden_files = {name for name in selected_files if name.startswith(("_", "."))}
        scans = [self._scan([name], F.lit(name)) for name in sorted(known_files)]
        if selected_files - known_files - hidden_files or not scans:
            path = folders.relative_path(self.spark, "_metadata.file_path", self.folder)
            scans.append(
                self._scan(
                    selected_files - known_files - hidden_files,
                    F.substring_index(path, "/", 1),
                )
            )
        if hidden_files:
            scans.append(self._read_whole(hidden_files))

        line = F.col("raw_bytes")
        size = F.octet_length("raw_bytes")
        stripped_line = F.when(
            F.substring(line, -1, 1) == F.lit(b"\r"), F.substring(line, 1, size - 1)
        ).otherwise(line)
        return union_by_name(scans).select(
            "line_id",
            "file_name",
            stripped_line.alias("raw_bytes"),
            (size + 1).alias("line_bytes"),
        )

    def present(self, names: Collection[str]) -> set[str]:
        return set(self.listed_files()).intersection(names)

    def listed_files(self) -> list[str]:
        names = folders.list_names(self.spark, self.folder)
        metadata_names = {"_SUCCESS", *(f".{name}.crc" for name in names)}
        hidden_names = (name for name in names if name.startswith(("_", ".")))
        metadata_names.update(
            name
            for name in hidden_names
            if folders.is_folder(self.spark, f"{self.folder}/{name}")
        )
        return [name for name in names if name not in metadata_names]

    def _scan(self, names: Collection[str], file_name: Column) -> DataFrame:
        paths = [folders.escape_glob(f"{self.folder}/{name}") for name in names]
        split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
            "split"
        )
        return self.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.struct(split, F.monotonically_increasing_id().alias("serial")).alias(
                "line_id"
            ),
            file_name.alias("file_name"),
            F.col("value").cast("binary").alias("raw_bytes"),
        )

    def _read_whole(self, names: Collection[str]) -> DataFrame:
        """Read lines from hidden files that Spark skips. Their names match no schema, so they need no `line_id`."""
        files = with_contents(
            create_local_df(self.spark, zip(names), "path string"), self.folder
        )
        lines = F.regexp_extract_all(
            F.decode("raw_bytes", ENCODING), F.lit(r"(?!\z)([^\n]*)\n?"), 1
        )
        exploded_df = files.select(
            F.col("path").alias("file_name"), F.explode(lines).alias("text")
        )
        return exploded_df.select(
            "file_name", F.encode("text", ENCODING).alias("raw_bytes")
        )


def open_delivery(
    spark: SparkSession,
    folder: str,
    year: int | str | None = None,
    cycles: Sequence[int] = VALID_CYCLES,
) -> Delivery:
    """Open the delivery in `folder`, using its archive table if present and its text files otherwise.

    If `year` is given, it must be in `cycles`, and only that cycle's files are recognized.
    """
    cycles = cycles if year is None else [validate_cycle(year, cycles)]
    return (
        ArchivedDelivery if has_table(spark, folder, "bulk_lines") else FolderDelivery
    )(spark, folder, cycles)
