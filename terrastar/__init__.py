"""terrastar: a Spark-native star-schema warehouse for climate and development indicators.

The library lands tabular open data (CSV files and data packages) in a lake, stages it under
declared schemas, loads checked dimension and fact tables, and analyses the resulting time
series. Every step is a DataFrame or Spark SQL job; nothing is collected to the driver except
small metadata such as descriptors, row counts and check reports.
"""

__version__ = "0.1.0"
