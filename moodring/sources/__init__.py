"""Table readers, feed decoders and snapshot sinks."""
