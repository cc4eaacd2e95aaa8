"""marketlake: Spark jobs for a person-to-person marketplace.

The library loads and validates the five shop tables (users, products,
purchases, payments, reviews), answers the marketplace reports as DataFrame
plans, and runs the supporting load, audit, streaming and model jobs.

Subpackages:

* ``sources``   -- reading the shop tables and writing tables atomically
* ``functions`` -- column expressions: exact means, percentages, months, parsing
* ``operators`` -- reusable DataFrame operators (integrity checks, key numbering,
  graph algorithms, similarity joins, sketches)
* ``plans``     -- the reports and jobs built from those operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
