"""pitchside: roster analytics on Spark.

Reads football roster data (players, clubs, leagues, nationalities and a
change feed of player updates), keeps the leagues that pass squad-size
thresholds, and publishes value, wage, age, headcount and position
statistics and leaderboards as DataFrames, views, tables or files.
"""

__version__ = "0.1.0"
