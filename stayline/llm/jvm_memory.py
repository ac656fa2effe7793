"""Limit the driver JVM's native memory usage over a long series of jobs.

Compiling hundreds of query plans allocates off-heap memory. The C allocator retains that memory
after it is freed, so it counts against the process limit for the rest of the application.
"""

from __future__ import annotations

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_DIAGNOSTIC_MBEAN_NAME = "com.sun.management:type=DiagnosticCommand"
_INVOKE_PARAMETER_TYPES = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def release_jvm_memory(spark: SparkSession) -> None:
    """Release free native memory to the OS, like ``jcmd System.trim_native_heap``.

    This is a no-op on JVMs that do not support the command.
    """
    jvm = spark._jvm
    gateway = spark.sparkContext._gateway
    parameter_types, arguments = (
        gateway.new_array(element_type, len(_INVOKE_PARAMETER_TYPES))
        for element_type in (jvm.Class, jvm.Object)
    )
    for i, class_name in enumerate(_INVOKE_PARAMETER_TYPES):
        parameter_types[i] = jvm.Class.forName(class_name)
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName(_DIAGNOSTIC_MBEAN_NAME),
        "systemTrimNativeHeap",
    )
    # Use reflection: Py4J cannot call the MBean server directly, as only its interface is exported.
    invoke_method = jvm.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", parameter_types
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)
