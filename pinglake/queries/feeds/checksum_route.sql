SELECT object_key, route, failure_reason FROM {{feed_verdicts}}
