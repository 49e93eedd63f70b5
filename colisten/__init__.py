"""colisten: playlist-library analytics on Spark DataFrames.

The package turns raw playlist exports into flat tables, cleans flat CSV
tables with fixed row rules, measures how many tracks per artist a playlist
holds, scores track co-occurrence, mines frequent track sets, ranks tracks on
the co-occurrence graph and summarises Spark event logs.  Every operator is a
function from DataFrames to DataFrames built from Spark's own expressions, so
Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
