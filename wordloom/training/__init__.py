"""Distributed training: one local model per shard, averaged on the cluster after every epoch."""
