"""Access to the raw area, which holds each source's files exactly as they were uploaded.

A source's files can be stored in two layouts, and both are read:

* **unpacked** (``loose``), as regular files of any size, optionally compressed, anywhere under
  ``<root>/vendas/``, ``clientes/`` or ``api_data/``;
* **packed**, as rows of the Parquet table ``vendas_files``, ``clientes_files`` or ``cep_files``. This layout
  avoids the small files problem: listing and opening millions of tiny files costs more than parsing them.

Files present in both layouts are deduplicated. The landing job batches postal documents into unpacked files
under ``api_data/landed/``, one document per line, and each line is treated as a separate file.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.operators.joins import prune_to_batch_range
from armazem.schemas import (
    CUSTOMERS,
    FILE_KEY,
    FILE_ORIGIN_FIELDS,
    POSTAL,
    RAW_FILE_SCHEMA,
    Fields,
    Source,
    to_ddl,
)
from armazem.sources.entries import split_into_entries, text_digest
from armazem.sources.file_choice import FILE_ID, FileFilter
from armazem.sources.large_arrays import split_arrays
from armazem.sources.large_files import LARGE_FILE_READERS, LargeFiles, is_compressed
from armazem.sources.tables import table_path
from armazem.storage import datasets, folders

LANDED_FOLDER = f"{POSTAL.raw_folder}/landed"

# Unpacked files above this size are split across tasks.
WHOLE_FILE_SETTING = "spark.armazem.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 2**20

_IS_LANDED = f"contains(_metadata.file_path, '/{LANDED_FOLDER}/')"
_UNPACKED_ORIGIN_EXPRS = [
    f"{FILE_ID} AS file_id",
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    """TIMESTAMP_NTZ '1970-01-01'
       + INTERVAL '0.000001' SECOND * unix_micros(_metadata.file_modification_time) AS uploaded_at""",
]
_UNPACKED_FILE_EXPRS = [
    *_UNPACKED_ORIGIN_EXPRS,
    rf"explode(IF({_IS_LANDED}, array_remove(split(value, '\n'), ''), array(value))) AS file_text",
]


@dataclass(frozen=True)
class Location:
    """The path, format and schema of one storage layout, for use by either a reader or a catalog table."""

    path: str
    format: str
    fields: Fields
    format_options: dict[str, str] = field(default_factory=dict)

    @property
    def options(self) -> dict[str, str]:
        return {"recursiveFileLookup": "true"} | self.format_options

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.path, self.format, to_ddl(self.fields), **self.options
        )


def files_sql(loose: str | None = None, packed: str | None = None) -> str:
    """Build SQL that returns one row per file from the tables registered over a source's locations."""
    columns = ", ".join(RAW_FILE_SCHEMA)
    queries = [f"SELECT {columns} FROM {packed}"] if packed else []
    if loose:
        exclude_packed = (
            f"ANTI JOIN {packed} USING ({', '.join(FILE_KEY)})" if packed else ""
        )
        queries.append(
            f"SELECT {columns} FROM (SELECT {', '.join(_UNPACKED_FILE_EXPRS)} FROM {loose}) {exclude_packed}"
        )
    return " UNION ALL ".join(queries)


def _union_or_empty(
    spark: SparkSession, dfs: list[DataFrame], schema: Fields
) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs) if dfs else datasets.empty(spark, schema)


class UnpackedFiles:
    """Reader for a folder's files, optionally limited to those in ``only`` and not in ``without``.

    Excluded files are never opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        only: DataFrame | None = None,
        without: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._only = only
        self._without = without

    def listing(self) -> DataFrame:
        """List the ID, name, upload time and size (``bytes``) of every non-empty file in the folder."""
        return self._load("binaryFile").selectExpr(
            *_UNPACKED_ORIGIN_EXPRS, "length AS bytes"
        )

    def empty_files(self) -> DataFrame:
        """Return every empty file in the folder. Spark lists these files but skips them in scans."""
        files = self._load("binaryFile")
        uris = files.inputFiles()
        if len(uris) == files.count():
            return datasets.empty(self.spark, RAW_FILE_SCHEMA)
        all_paths = self.spark.createDataFrame(uris, "string").select(
            F.regexp_replace("value", ":///", ":/")
        )
        scanned_paths = files.select(
            F.regexp_replace("_metadata.file_path", ":///", ":/")
        )
        mtimes = [
            (uri, folders.modified_millis(self.spark, uri))
            for [uri] in all_paths.subtract(scanned_paths).collect()
        ]
        metadata_expr = """named_struct('file_path', uri, 'file_name', substring_index(uri, '/', -1),
                                   'file_modification_time', timestamp_millis(millis)) AS _metadata"""
        metadata = datasets.create_literal_df(
            self.spark, mtimes, {"uri": "string", "millis": "bigint"}
        ).selectExpr(metadata_expr)
        return metadata.selectExpr(*_UNPACKED_ORIGIN_EXPRS, "'' AS file_text")

    def whole(self, source: Source, large_too: bool = True) -> DataFrame:
        """Return one row per file with its text. Landed files are split across tasks, each line counting as a file."""
        is_landed = F.expr(_IS_LANDED)
        scans = [
            self._load("text", wholetext="true").filter(
                ~is_landed & (F.lit(large_too) | ~self._is_large())
            )
        ]
        if source is POSTAL:
            scans.append(self._load("text", lineSep="\n").filter(is_landed))
        pruned_scans, filter_files = self._choose(scans)
        return filter_files(
            reduce(DataFrame.union, pruned_scans).selectExpr(
                *FILE_ORIGIN_FIELDS, "value AS file_text"
            )
        )

    def cut_at(self, separator: str) -> DataFrame:
        """Read the text in blocks, split on ``separator`` into ``value`` rows. May include unselected files."""
        [fragments], _ = self._choose([self._load("text", lineSep=separator)])
        return fragments

    def large(self) -> LargeFiles | None:
        """Return a line-based reader for the large or compressed files, or None if the folder has none."""
        if self._load("binaryFile").filter(self._is_large()).isEmpty():
            return None
        scans, filter_files = self._choose(
            [
                self._load(**options).filter(self._is_large())
                for options in LARGE_FILE_READERS
            ]
        )
        return LargeFiles(*scans, filter_files)

    def _is_large(self) -> Column:
        """Build a predicate matching large or compressed files.

        Spark pushes ``_metadata`` predicates down to the file listing, so non-matching files are never opened.
        """
        max_bytes = int(
            self.spark.conf.get(WHOLE_FILE_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        return (F.col("_metadata.file_size") > max_bytes) | is_compressed(
            F.col("_metadata.file_name")
        )

    def _load(self, file_format: str, **options: str) -> DataFrame:
        return self.spark.read.load(
            self.path, file_format, recursiveFileLookup="true", **options
        )

    def _choose(
        self, scans: list[DataFrame]
    ) -> tuple[list[DataFrame], Callable[[DataFrame], DataFrame]]:
        """Return the scans pruned to the selected files, with origin columns added, and :meth:`FileFilter.refine`.

        The filter lists the folder after the scans do, so a file that arrives in between cannot be included just
        because its upload hour matches.
        """
        metadata_columns = [
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_block_start AS block_start",
        ]
        columns = [*_UNPACKED_ORIGIN_EXPRS, *metadata_columns, "value"]
        if self._only is None and self._without is None:
            return [scan.selectExpr(*columns) for scan in scans], lambda df: df
        file_filter = FileFilter(self._load("binaryFile"), self._only, self._without)
        return [
            scan.filter(file_filter.condition).selectExpr(*columns) for scan in scans
        ], file_filter.refine


class RawArea:
    """Reader for the unpacked files under ``root`` and the packed tables in ``packed_root`` (default: ``root``)."""

    def __init__(self, spark: SparkSession, root: str, packed_root: str | None = None):
        self.spark = spark
        self.root = root
        self.packed_root = packed_root or root

    def locations(self, source: Source) -> dict[str, Location]:
        """Return the source's existing locations, keyed by layout. Empty if the source is missing."""
        candidates = {
            "loose": Location(
                f"{self.root}/{source.raw_folder}",
                "text",
                {"value": "string"},
                {"wholetext": "true"},
            ),
            "packed": Location(
                table_path(self.packed_root, source.packed_table),
                "parquet",
                RAW_FILE_SCHEMA,
            ),
        }
        return {
            layout: location
            for layout, location in candidates.items()
            if folders.exists(self.spark, location.path)
        }

    def listing(self, source: Source, empty_too: bool = False) -> DataFrame:
        """List the ID, name, upload time and ``bytes`` of files in either layout, without opening unpacked files."""
        locations, listings = self.locations(source), []
        columns = [
            *FILE_ORIGIN_FIELDS,
            "CAST(octet_length(file_text) AS BIGINT) AS bytes",
        ]
        if "loose" in locations:
            unpacked = UnpackedFiles(self.spark, locations["loose"].path)
            listings += (
                [unpacked.listing(), unpacked.empty_files().selectExpr(*columns)]
                if empty_too
                else [unpacked.listing()]
            )
        if "packed" in locations:
            listings.append(locations["packed"].read(self.spark).selectExpr(*columns))
        return _union_or_empty(
            self.spark, listings, FILE_ORIGIN_FIELDS | {"bytes": "bigint"}
        )

    def files(self, source: Source, without: DataFrame | None = None) -> DataFrame:
        """Return one row per file with its full text, including empty files.

        Intended for file-level operations; use :meth:`entries` for parsing. Unpacked files listed in ``without``
        are not opened.
        """
        dfs, unpacked = self._forms(source, without=without)
        if unpacked:
            empty_files = unpacked.empty_files()
            dfs += [
                unpacked.whole(source),
                empty_files.join(dfs[0], FILE_KEY, "left_anti") if dfs else empty_files,
            ]
        return _union_or_empty(self.spark, dfs, RAW_FILE_SCHEMA)

    def entries(self, source: Source, only: DataFrame | None = None) -> DataFrame:
        """Split the source's files into entries, optionally limited to the files listed in ``only``."""
        whole_files, large_files = self._by_size(source, only)
        dfs = [large_files.entries(source)] if large_files else []
        if (
            large_files
            and source is CUSTOMERS
            and not (array_files := large_files.array_files()).isEmpty()
        ):
            make_reader = partial(
                UnpackedFiles, self.spark, self.locations(source)["loose"].path
            )
            array_entries, unsplit_files = split_arrays(
                make_reader(only=array_files).cut_at("}"), array_files
            )
            dfs.append(array_entries)
            whole_files = whole_files.unionByName(
                make_reader(only=unsplit_files).whole(source)
            )
        return reduce(
            DataFrame.unionByName, dfs, split_into_entries(source, whole_files)
        )

    def digests(self, source: Source) -> DataFrame:
        """Return each non-empty file's ``text_bytes`` and ``digest``, which identify its text however it is stored."""
        whole_files, large_files = self._by_size(source)
        digests = whole_files.filter("file_text <> ''").select(
            *FILE_ORIGIN_FIELDS,
            text_digest(F.col("file_text")).alias("digest"),
            F.octet_length("file_text").cast("bigint").alias("text_bytes"),
        )
        return digests.unionByName(large_files.digests()) if large_files else digests

    def _by_size(
        self, source: Source, only: DataFrame | None = None
    ) -> tuple[DataFrame, LargeFiles | None]:
        """Return the files that are read whole and a line-based reader for the rest. Postal documents are never split."""
        dfs, unpacked = self._forms(source, only)
        large_files = unpacked.large() if unpacked and source is not POSTAL else None
        if unpacked:
            dfs.append(unpacked.whole(source, large_too=not large_files))
        return _union_or_empty(self.spark, dfs, RAW_FILE_SCHEMA), large_files

    def _forms(
        self,
        source: Source,
        only: DataFrame | None = None,
        without: DataFrame | None = None,
    ) -> tuple[list[DataFrame], UnpackedFiles | None]:
        """Return the packed files, if any, and a reader for the files that have not been packed."""
        locations, dfs = self.locations(source), []
        if "packed" in locations:
            packed = locations["packed"].read(self.spark)
            without = (
                packed
                if without is None
                else packed.select("file_id").union(without.select("file_id"))
            )
            if only is not None:
                packed = prune_to_batch_range(packed, only, "uploaded_at").join(
                    only, FILE_KEY, "left_semi"
                )
            dfs.append(
                datasets.repartition_for_parsing(packed, locations["packed"].path)
            )
        return dfs, (
            UnpackedFiles(self.spark, locations["loose"].path, only, without)
            if "loose" in locations
            else None
        )
