"""plyscrub: validate and clean large tables of recorded chess games with Spark.

Every job is a plain function over DataFrames. Tables are read with
:func:`plyscrub.sources.tables.read_table`; games are replayed on executors by
:func:`plyscrub.operators.replay.judge_games`; reports, joins, windows and
streaming jobs are built from Spark's own operators on top of those verdicts.
"""

__version__ = "0.1.0"
