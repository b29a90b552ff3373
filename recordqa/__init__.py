"""recordqa: quality measurement of cultural-heritage metadata records on Spark.

The package turns raw JSON record lines into per-record measurements
(completeness, multilinguality, language tags, field patterns, entity
linkage, uniqueness) and rolls them up by dataset, provider, country and
language into statistics, histograms and reports.  Every operator is a plain
function from DataFrames to DataFrames built on Spark's public API.
"""

__all__ = ["schema"]
