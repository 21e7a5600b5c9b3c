"""Structured Streaming jobs. Each returns a writer so the caller can choose the trigger.

No job uses a watermark, so sales and corrections are counted however late they arrive. State must
therefore be retained indefinitely. It is stored in tables rather than Spark's state store, so it
can be queried and joins against it can split skewed keys.
"""
