"""ledgerflow: a retail-banking warehouse built on Spark DataFrames.

Raw customers, accounts and transactions become cleaned staging tables, an
enriched transaction set, a daily fact table with fees and risk counts, and
customer and account dimensions.  The fact is kept current by incremental,
restartable refreshes; reusable data-quality checks gate publication; reports
answer volume, spending and customer-value questions.

Sub-packages:

* ``sources``   - declared raw schemas, table readers and writers, CSV feed ingest
* ``functions`` - business rules as Spark ``Column`` expressions
* ``operators`` - DataFrame-to-DataFrame building blocks (staging, joins, marts,
  checks, history, sketches, identity resolution, fraud scoring)
* ``plans``     - runnable jobs that tie operators into warehouse runs and reports
* ``streaming`` - Structured Streaming versions of the fact and monitors
"""

from ledgerflow.context import RunContext

__all__ = ["RunContext"]
