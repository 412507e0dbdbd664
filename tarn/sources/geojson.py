"""GeoJSON writer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.sources.store import Format, OutputFolder

# Override any session-level record limit so a FeatureCollection is never split across files.
_UNSPLIT_TEXT_FORMAT = Format("text", {"maxRecordsPerFile": "0"})


def _generate_feature_collection_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"value": ['{"type":"FeatureCollection","features":[']})
    separator = ""
    for batch in batches:
        if batch.num_rows:
            first, *rest = batch["feature"].to_pylist()
            yield pa.record_batch(
                {"value": [separator + first, *(f",{feature}" for feature in rest)]}
            )
            separator = ","
    yield pa.record_batch({"value": ["]}"]})


def write_feature_collections(
    out: OutputFolder, name: str, features_df: DataFrame
) -> str:
    """Write the `feature` column as one complete FeatureCollection file per partition."""
    lines_df = features_df.select("feature").mapInArrow(
        _generate_feature_collection_lines, "value string"
    )
    return out.write(name, lines_df, _UNSPLIT_TEXT_FORMAT)
