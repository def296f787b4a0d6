SELECT raw_id, es_legendario, es_mitico, es_bebe FROM typed_rows
