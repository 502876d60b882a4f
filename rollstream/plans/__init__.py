"""The jobs: word counts over landed text, sensor roll-ups, Kafka feeds and
sink deliveries, each a function ``(spark, data_dir) -> DataFrame``."""
