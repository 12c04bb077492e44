"""Ready-made jobs bound to a data folder of log dumps.

Each public function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the result DataFrame without collecting it.
"""
