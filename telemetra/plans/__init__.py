"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

* ``analytics`` -- figures over the stored family tables;
* ``views`` -- the operator and executive views as one figure table each;
* ``topic`` -- decoding, routing and judging the topic dump in batch;
* ``exports`` -- CSV exports: reading, cleaning, publishing and auditing;
* ``storage`` -- writing tables, documents and the long export.

Every job reads whole tables; a newest-rows cap appears only in the jobs
whose purpose is that cap.
"""
