"""qualis: data-quality checks for large tables, expressed as Spark DataFrame plans.

Checks are declared in Python or in three configuration tables (entities, rules, bindings).
A whole suite of checks is measured in a few shared scans, one auditable result row is kept per
binding, and the data is split into valid records and quarantined records labelled with the
rules they broke.  Schema contracts received as JSON documents are parsed and enforced as
DataFrame reports (types, not-null, primary and foreign keys).
"""

__version__ = "0.1.0"
