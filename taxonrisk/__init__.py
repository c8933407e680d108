"""Species conservation analytics on Apache Spark.

Catalogues, range records and field sightings are joined into one labelled feature table, which is
used to report threat by taxon and range size and to train and serve threat classifiers.
"""

__version__ = "0.1.0"
