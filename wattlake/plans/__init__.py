"""Jobs: each public function takes ``(spark, source_dir)`` (the folder of raw
landing tables), builds one lazy plan over the whole input and returns its
result DataFrame.  Jobs that store data write below ``settings.lake_root``."""
