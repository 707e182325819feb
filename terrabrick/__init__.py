"""terrabrick: Earth-observation analytics as Spark DataFrame jobs.

A raster is a DataFrame with one row per pixel (``px``, ``py``) and one
column per band; a scene stack adds ``scene_id`` and ``acquired``.  Zone
polygons are rasterised once into a table of pixel spans, so clipping,
zonal statistics and area reports become ordinary equi-joins and
aggregations that Catalyst plans and Tungsten executes.

Sub-packages:

* ``sources``   - readers and writers (Parquet tables, CSV, GeoJSON, snapshots)
* ``functions`` - Column expressions (band maths, areas, names, dates)
* ``operators`` - DataFrame to DataFrame building blocks
* ``plans``     - end-to-end jobs over a workspace folder of tables
* ``streaming`` - Structured Streaming ingest and incremental composites
"""

__version__ = "0.1.0"
