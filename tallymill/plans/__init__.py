"""Jobs and reports, organized by subject area.

In each package, the topic modules define DataFrame transformations, ``queries`` binds them to the
tables in a data directory, and ``expected`` defines the equivalent DuckDB SQL used by the tests.
"""

from datetime import date

# Default reference date for ages and look-back periods in the predefined queries.
REPORT_DATE = date(2025, 1, 15)
