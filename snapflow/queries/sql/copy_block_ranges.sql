SELECT * EXCLUDE (content), octet_length(content) AS copied_bytes, md5(content) AS checksum FROM block_contents
