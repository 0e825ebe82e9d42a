"""quipu: a PySpark engine that turns regional public-investment records into a
validated star schema and answers dashboard and analysis questions over it.

Layout:
  functions/  column expressions (trimming, folding, date parsing, labels)
  operators/  reusable DataFrame operators (keys, dimensions, checks, ranking)
  sources/    table, workbook and JDBC readers and writers
  plans/      the investment mart: cleaning, star schema, dashboard, analyses
  streaming/  Structured Streaming jobs over arriving workbook rows
"""

__version__ = "0.1.0"
