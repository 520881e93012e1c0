    trace_id, feed_id, endpoint, http_status, started_at, finished_at, body,
    caller.app AS caller_app, caller.build AS caller_build,
    len(tags)::INTEGER AS tag_count, hex(digest) AS digest_hex
