"""Named jobs.  Each takes ``(spark, sf_dir)``, reads the tables it needs from
that folder and returns its main result as a DataFrame; ``run_*`` variants
return a ``JobResult`` with rejects and counters too."""
