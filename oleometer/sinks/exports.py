"""CSV exports for analysts."""

import uuid

from pyspark.sql import DataFrame

from oleometer.sinks.versions import FileSystem
from oleometer.sources.delimited import CSV_DIALECT

# Marks a folder as an export. Readers skip names that start with an underscore.
MARKER_FILE = "_EXPORT"


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `df` as standard CSV files.

    Each partition becomes a UTF-8 file with a header, named in partition order, so the sort order is preserved.
    Nulls are written as empty fields and doubles keep full precision.

    Files are staged in `<folder>.history` and moved into place once complete, so a failed write leaves the previous
    export intact. The replaced export is kept in the history. Raises if `folder` exists and is not an export.
    """
    fs = FileSystem(df.sparkSession, folder)
    if fs.exists(folder) and not fs.exists(f"{folder}/{MARKER_FILE}"):
        raise FileExistsError(f"{folder} exists and is not an export")
    history_prefix = f"{folder.rstrip('/')}.history/{uuid.uuid4().hex[:16]}"
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(
        f"{history_prefix}-draft", header=True, **CSV_DIALECT, **whitespace_options
    )
    fs.create_text(f"{history_prefix}-draft/{MARKER_FILE}", "")
    if fs.exists(folder):
        fs.rename(folder, f"{history_prefix}-replaced")
    fs.rename(f"{history_prefix}-draft", folder)
