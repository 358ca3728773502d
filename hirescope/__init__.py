"""hirescope: a Spark-native warehouse for job-listing sightings.

Stored crawl payloads (RSS pages, HTML pages, JSON search responses) are
parsed into raw sighting tables; the sightings are conformed into one
canonical listing row per job, classified by role and seniority, tagged with
the technologies they mention using replaceable rule tables, and published
as a star schema with reporting views.  The same DataFrame operators serve a
full rebuild, an incremental daily refresh and a Structured Streaming job.

Sub-packages:

* ``functions`` - column expressions (text cleaning, URL hosts, rule folding).
* ``sources``   - table loading, payload parsing and NDJSON landing files.
* ``operators`` - DataFrame -> DataFrame transformations.
* ``plans``     - whole jobs that read a warehouse folder and return results.
* ``streaming`` - Structured Streaming versions of the refresh and counters.
"""

__version__ = "0.1.0"
