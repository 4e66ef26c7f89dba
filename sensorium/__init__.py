"""sensorium: multimodal context analytics on Spark.

Camera, microphone and GPS data become time-aligned context records and
validated decisions through DataFrame and Structured Streaming jobs. See
``sensorium.plans`` for the named jobs and ``sensorium.streaming`` for streams.
"""
