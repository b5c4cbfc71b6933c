"""rosterforge: daily fantasy basketball analytics on Spark DataFrames.

The library turns stored slate listings, a player registry, a stored web crawl
(game logs, directories, projection feeds) and saved lineup populations into
typed tables, projections and lineups under a salary cap.  Every operator is a
function from DataFrames to a DataFrame; the jobs in ``rosterforge.plans`` read
the tables of one folder and wire the operators together.

Subpackages:

* ``sources``    table readers, stored-page selection and HTML extraction, sinks
* ``functions``  Column-level helpers: cell cleaning, page keys, scoring, draws
* ``operators``  listing, registry, feeds, projections, lineups, search, teams
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of registry sync and extraction
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming"]
