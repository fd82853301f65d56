"""Per-run output folders, written for all runs by a few shared Spark jobs.

``runs/run=<name>/`` has one subfolder per output: ``output=csv``, ``output=xlsx``, ``output=kpis``
and ``output=audit``. Each run's tables include its own extra columns. Initializing a run overwrites
any previous run with the same name and leaves other runs unchanged.

Tasks read and write files directly by run name. With Spark's file sources, the driver would move
and list the files for all runs sequentially.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.frames import union_by_name
from tillroll.sinks import xlsx
from tillroll.sinks.csv_files import csv_line
from tillroll.sinks.workbooks import MAX_ROWS, MAX_SHEET_BYTES, SHEET_NAME
from tillroll.sources.workbooks import DATA_ROW, sheet_rows
from tillroll.storage import (
    join_path,
    exists,
    materialize,
    qualify_path,
    estimate_num_tasks,
)

RUNS_OUTPUT = "runs"

_BYTES_PER_TASK = 4 << 20
_RUNS_PER_TASK = 1000
_BATCH_ROWS = 10_000


def run_folder_name() -> Column:
    """Derive a folder name from ``workbook_id``: the ID if numeric, else basename slug and hash."""
    workbook_id = F.col("workbook_id").cast("string")
    slug = F.regexp_replace(
        F.substring_index(workbook_id, "/", -1), r"\W+", "-"
    ).substr(1, 60)
    hashed_name = F.concat_ws("-", slug, F.sha2(workbook_id, 256).substr(1, 16))
    return (
        F.when(workbook_id.rlike(r"\A-?[0-9]{1,19}\z"), workbook_id)
        .otherwise(hashed_name)
        .alias("run")
    )


def _write_json(
    documents_df: DataFrame, output_dir: str, subfolder: str, file_name: str
) -> None:
    """Write each ``(run, document)`` row to a file under its run folder."""
    spark = documents_df.sparkSession
    root_uri = qualify_path(spark, join_path(output_dir, RUNS_OUTPUT))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, document in zip(*batch.to_pydict().values()):
                with xlsx.drafted(
                    f"{root_uri}/run={run}{subfolder}", file_name
                ) as file:
                    file.write(f"{document}\n".encode())
            yield batch.select(["run"])

    partitioned_df = documents_df.toDF("run", "document").repartition(
        spark.sparkContext.defaultParallelism
    )
    partitioned_df.mapInArrow(write_files, "run string").write.format("noop").mode(
        "append"
    ).save()


def init_run_folders(runs_df: DataFrame, output_dir: str) -> None:
    """Create or reset each run folder so it contains only its row of ``runs_df``."""
    root = join_path(output_dir, RUNS_OUTPUT)
    named_df = runs_df.select("*", run_folder_name())
    root_uri = qualify_path(runs_df.sparkSession, root)

    def filter_existing_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, folder = xlsx.located(root_uri)
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{folder}/run={run}" for run in batch["run"]]
            )
            yield batch.filter(
                pa.array([info.type != fs.FileType.NotFound for info in file_infos])
            )

    if exists(runs_df.sparkSession, root):
        # Dynamic partition overwrite clears the folders left by previous runs.
        existing_df = materialize(
            named_df.mapInArrow(filter_existing_runs, named_df.schema), "repeated-runs"
        )
        writer = existing_df.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run").json(root, "overwrite")
        named_df = named_df.join(existing_df.select("run"), "run", "left_anti")
    _write_json(
        named_df.select("run", F.to_json(F.struct(*runs_df.columns))),
        output_dir,
        "",
        "run.json",
    )


def write_documents(df: DataFrame, output_dir: str, output: str, *columns: str) -> None:
    """Write ``columns`` as JSON to each initialized run folder. Expects one row per run."""
    documents_df = df.select(
        run_folder_name(), F.to_json(F.struct(*columns), {"ignoreNullFields": False})
    )
    _write_json(documents_df, output_dir, f"/output={output}", f"{output}.json")


def write_tables(
    df: DataFrame,
    runs_df: DataFrame,
    output_dir: str,
    order_by: str,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Export each run's rows to CSV and Excel, and return ``rows_exported`` per ``run``.

    ``runs_df`` lists each run's ``extra_columns``; ``df`` holds their values in ``extra_cells``.
    Empty runs get header-only files. As with decoding, each run is handled by a single task.
    """
    root_uri = qualify_path(df.sparkSession, join_path(output_dir, RUNS_OUTPUT))
    base_columns = df.drop("extra_cells").columns
    extra_values = F.expr("transform(extra_columns, name -> extra_cells[name])")
    lines_df = (
        runs_df.select("workbook_id", "extra_columns")
        .join(df, "workbook_id", "left")
        .repartition(estimate_num_tasks(df, _BYTES_PER_TASK), run_folder_name())
        .sortWithinPartitions("workbook_id", order_by)
        .select(
            run_folder_name(),
            "extra_columns",
            csv_line(map(F.lit, base_columns), F.col("extra_columns")).alias("header"),
            F.when(
                F.isnotnull(order_by), csv_line(map(F.col, base_columns), extra_values)
            ).alias("line"),
            extra_values.alias("extras"),
            *base_columns,
        )
    )

    def serialize_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield ``((run, header), row)``, where the header and row are ``(csv, xml)`` pairs."""
        for batch in batches:
            runs, extra_columns, headers, lines, extra_cells, *base_arrays = (
                batch.columns
            )
            csv_headers = headers.to_pylist()
            header_cache = {}
            rows = zip(lines.to_pylist(), xlsx.row_elements(base_arrays, extra_cells))
            for i, (run, csv_header, row) in enumerate(
                zip(runs.to_pylist(), csv_headers, rows)
            ):
                if csv_header not in header_cache:
                    header_cache[csv_header] = csv_header, xlsx.header_row(
                        base_columns + extra_columns[i].as_py()
                    )
                yield (run, header_cache[csv_header]), row

    def write_csv_and_yield_xml(
        rows: Iterable[tuple], csv_file: BinaryIO
    ) -> Iterator[bytes]:
        sheet_bytes = 0
        for row_index, (line, xml) in enumerate(rows):
            if line is not None:
                csv_file.write(f"{line}\n".encode())
                yield xml
            sheet_bytes += len(xml)
            if row_index == max_rows or sheet_bytes > MAX_SHEET_BYTES:
                return

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (run, header), group in groupby(serialize_rows(batches), itemgetter(0)):
            run_rows = map(itemgetter(1), group)
            rows_exported = 0
            for part, first_row in enumerate(run_rows, 1):
                folder = f"{root_uri}/run={run}"
                name = f"sales-{part}"
                with xlsx.drafted(f"{folder}/output=csv", f"{name}.csv") as csv_file:
                    xml_rows = write_csv_and_yield_xml(
                        chain([header, first_row], run_rows), csv_file
                    )
                    row_count = xlsx.save(
                        f"{folder}/output=xlsx", f"{name}.xlsx", SHEET_NAME, xml_rows
                    )
                rows_exported += row_count - 1
            yield pa.record_batch({"run": [run], "rows_exported": [rows_exported]})

    return materialize(
        lines_df.mapInArrow(write_files, "run string, rows_exported long"), "exports"
    )


def _read_files(
    run_names_df: DataFrame,
    output_dir: str,
    output: str,
    read_file: Callable[[str, BinaryIO], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read each file in one output of the given runs with ``read_file(path, stream)``."""
    root_uri = qualify_path(
        run_names_df.sparkSession, join_path(output_dir, RUNS_OUTPUT)
    )

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = xlsx.located(root_uri)
        for run in chain.from_iterable(batch["run"].to_pylist() for batch in batches):
            selector = fs.FileSelector(
                f"{root}/run={run}/output={output}", allow_not_found=True
            )
            for file in filesystem.get_file_info(selector):
                if file.extension == output:
                    with filesystem.open_input_stream(file.path) as stream:
                        yield from read_file(file.path, stream)

    return run_names_df.mapInArrow(read_runs, schema)


def _read_csv_rows(run_names_df: DataFrame, output_dir: str) -> DataFrame:
    """Read the ``header`` and ``cells`` for each data row in the runs' CSV files."""
    row_type = pa.list_(pa.string())

    def read_file(path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        reader = csv.reader(io.TextIOWrapper(stream, "utf-8", newline=""))
        header = pa.scalar(next(reader, []), row_type)
        while rows := [
            [cell or None for cell in row] for row in islice(reader, _BATCH_ROWS)
        ]:
            cells = pa.array(rows, row_type)
            yield pa.record_batch(
                {"header": pa.repeat(header, len(cells)), "cells": cells}
            )

    return _read_files(
        run_names_df,
        output_dir,
        "csv",
        read_file,
        "header array<string>, cells array<string>",
    )


def _read_workbook_rows(run_names_df: DataFrame, output_dir: str) -> DataFrame:
    """Read the ``header`` and ``cells`` for each data row in the runs' workbooks."""

    def read_file(path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"workbook_id": [path], "content": [stream.read()]})

    files_df = _read_files(
        run_names_df,
        output_dir,
        "xlsx",
        read_file,
        "workbook_id string, content binary",
    )
    return sheet_rows(files_df, spread=False).filter(DATA_ROW).select("header", "cells")


def read_tables(runs_df: DataFrame, output_dir: str, schema: StructType) -> DataFrame:
    """Read back the CSV and Excel exports of the given runs.

    Each row has its ``format``, the columns of ``schema``, and ``extra_cells``: the non-null extra
    values as ``header=text`` pairs, sorted by header and joined with ``|``.
    """
    parallelism = runs_df.sparkSession.sparkContext.defaultParallelism
    run_names_df = runs_df.select(run_folder_name()).distinct()
    run_names_df = run_names_df.repartition(
        max(runs_df.count() // _RUNS_PER_TASK, parallelism)
    )
    dfs_by_format = {
        "csv": _read_csv_rows(run_names_df, output_dir),
        "xlsx": _read_workbook_rows(run_names_df, output_dir),
    }
    typed_columns = [
        F.get("cells", i).cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    extras_sql = f"slice(arrays_zip(header, cells), {len(schema) + 1}, size(cells))"
    non_null_sql = f"sort_array(filter({extras_sql}, pair -> pair.cells IS NOT NULL))"
    joined_sql = f"array_join(transform({non_null_sql}, pair -> pair.header || '=' || pair.cells), '|')"
    exports_df = union_by_name(
        df.withColumn("format", F.lit(name)) for name, df in dfs_by_format.items()
    )
    return exports_df.select(
        "format", *typed_columns, F.expr(joined_sql).alias("extra_cells")
    )
