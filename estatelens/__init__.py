"""estatelens: inventory and audit a SQL Server and SSIS estate with Spark.

Catalog snapshots, agent jobs, the ETL catalog, the package execution feed and
package files of many servers go in; catalog, job, package and execution
reports for the whole estate come out, as DataFrames.  See ``estatelens.jobs``
for every runnable job and ``estatelens.operators`` for the building blocks.
"""
