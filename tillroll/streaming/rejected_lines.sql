SELECT entity, source_file, raw_line FROM ${judged_lines} WHERE NOT accepted
