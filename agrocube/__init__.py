"""agrocube: agro-climate feature engineering on Spark DataFrames.

The package turns gridded sunlight, hourly air and soil readings and a crop
requirement catalogue into model-ready feature tables:

* ``sources``    declared-schema scans, packed-value decoding and sinks
* ``functions``  Column -> Column formulas (day length, light integral, flags)
* ``operators``  DataFrame -> DataFrame building blocks (regrid, resample,
                 cleaning, per-cell series statistics, audits)
* ``plans``      end-to-end jobs and reports built from the operators
* ``streaming``  incremental and streaming maintenance of the stored tables
"""

__version__ = "0.1.0"
