"""dosewise: Spark analytics for immunisation campaigns.

Loads and validates the campaign registry (vaccine types, batches, shipments, stations,
staff shifts, sessions, patients, doses and diagnoses) and answers questions about it
as lazy Spark DataFrames: stock and batch locations, staffing, coverage and uptake,
symptom frequencies and contact tracing.
"""

from dosewise.catalog import Tables

__all__ = ["Tables"]
