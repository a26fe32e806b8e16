"""ticketlens: clean and analyse engineering-ticket data with Spark.

Column rules live in ``ticketlens.functions`` (``Column -> Column``), table
operators in ``ticketlens.operators`` (``DataFrame -> DataFrame``), readers and
writers in ``ticketlens.sources``, runnable jobs over a folder of tables in
``ticketlens.plans`` and Structured Streaming jobs in ``ticketlens.streaming``.
Operators are lazy: none collects, caches or changes session settings.
"""

__version__ = "0.1.0"
