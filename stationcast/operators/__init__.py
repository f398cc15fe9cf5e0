"""DataFrame-to-DataFrame transformations.

Operators expect missing values to be null, not NaN; the readers in `stationcast.sources` ensure
this. Column names passed to operators must be plain SQL identifiers.

Readings can be heavily skewed by station, so no operator moves all of a station's readings into
one task. Windows over a whole station are used only on daily or coarser data, where the row count
is bounded by the date range.
"""
